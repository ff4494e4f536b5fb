-- above_btm_average
SELECT listing_id, name, location, votes FROM restaurant_listings
WHERE votes > (SELECT CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) FROM restaurant_listings WHERE location = 'BTM')
