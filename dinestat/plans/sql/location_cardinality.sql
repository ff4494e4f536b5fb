-- location_cardinality
SELECT CAST(count(*) AS BIGINT) AS total_locations,
       CAST(count(DISTINCT location) AS BIGINT) AS unique_locations
FROM restaurant_listings
