-- duplicate_summary
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT name) AS BIGINT) AS unique_restaurants,
       CAST(count(*) - count(DISTINCT name) AS BIGINT) AS duplicate_records
FROM restaurant_listings
