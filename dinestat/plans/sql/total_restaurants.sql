-- total_restaurants
SELECT CAST(count(*) AS BIGINT) AS total_restaurants FROM restaurant_listings
