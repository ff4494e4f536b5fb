-- top_locations_by_count
SELECT location, CAST(count(*) AS BIGINT) AS restaurant_count FROM restaurant_listings
GROUP BY location ORDER BY restaurant_count DESC, location ASC NULLS FIRST LIMIT 10
