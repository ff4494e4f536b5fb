-- unique_listings
SELECT DISTINCT * FROM restaurant_listings
