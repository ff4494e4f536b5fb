-- row_count
SELECT CAST(count(*) AS BIGINT) AS total_rows FROM restaurant_listings
