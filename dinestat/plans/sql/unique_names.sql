-- unique_names
SELECT CAST(count(DISTINCT name) AS BIGINT) AS unique_restaurants FROM restaurant_listings
