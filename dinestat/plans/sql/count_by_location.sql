-- count_by_location
SELECT location, CAST(count(*) AS BIGINT) AS restaurant_count FROM restaurant_listings GROUP BY location
