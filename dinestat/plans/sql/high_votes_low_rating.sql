-- high_votes_low_rating
SELECT listing_id, name, location, rate, votes FROM restaurant_listings
WHERE rate IS NOT NULL AND rate < 3.5
  AND votes > (SELECT CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) FROM restaurant_listings WHERE rate IS NOT NULL)
