-- cost_bands
SELECT CASE WHEN approx_cost IS NULL THEN 'Unknown'
            WHEN approx_cost < 300 THEN 'Under 300'
            WHEN approx_cost < 600 THEN '300-599'
            WHEN approx_cost < 1000 THEN '600-999'
            WHEN approx_cost < 2000 THEN '1000-1999'
            ELSE '2000 and above' END AS cost_band,
       CAST(count(*) AS BIGINT) AS restaurants,
       CAST(count(rate) AS BIGINT) AS rated_restaurants,
       CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating,
       CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes
FROM restaurant_listings GROUP BY 1
