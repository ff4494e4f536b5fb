-- avg_cost_by_location
SELECT location, CAST(sum(approx_cost) // NULLIF(count(approx_cost), 0) AS BIGINT) AS avg_cost FROM restaurant_listings GROUP BY location
