-- top_rated_locations
SELECT location, CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating FROM restaurant_listings WHERE rate IS NOT NULL
GROUP BY location ORDER BY avg_rating DESC NULLS LAST, location ASC NULLS FIRST LIMIT 5
