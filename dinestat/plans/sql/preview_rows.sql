-- preview_rows
SELECT * FROM restaurant_listings ORDER BY listing_id LIMIT 5
