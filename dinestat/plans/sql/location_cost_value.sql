WITH banded AS (
  SELECT location, rate,
         CASE WHEN approx_cost IS NULL THEN 'unknown'
              WHEN approx_cost < 300 THEN 'under 300'
              WHEN approx_cost < 600 THEN '300-599'
              WHEN approx_cost < 1000 THEN '600-999'
              WHEN approx_cost < 2000 THEN '1000-1999'
              ELSE '2000 and above' END AS cost_band
  FROM restaurant_listings
),
valued AS (
  SELECT location, cost_band, count(*) AS restaurant_count, count(rate) AS rated_count,
         sum(CAST(round(rate * 10) AS BIGINT))::DOUBLE / nullif(count(rate) * 10, 0) AS avg_rating
  FROM banded GROUP BY location, cost_band
)
SELECT location, cost_band, restaurant_count, rated_count, avg_rating,
       CASE WHEN avg_rating IS NOT NULL
            THEN rank() OVER (PARTITION BY cost_band ORDER BY avg_rating DESC NULLS LAST) END AS rating_rank
FROM valued
