-- rating_above_overall
SELECT listing_id, name, location, rate FROM restaurant_listings
WHERE CAST(round(rate * 10) AS BIGINT) * (SELECT count(rate) FROM restaurant_listings) > (SELECT sum(CAST(round(rate * 10) AS BIGINT)) FROM restaurant_listings)
