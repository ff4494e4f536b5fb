-- dense_low_rated
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
g AS (SELECT location, count(*) AS n, sum(CAST(round(rate * 10) AS BIGINT)) AS t FROM r GROUP BY location)
SELECT location, CAST(n AS BIGINT) AS restaurant_count, CAST(t AS DOUBLE) / (10 * n) AS avg_rating FROM g
WHERE n > (SELECT sum(n) // count(n) FROM g)
  AND t * (SELECT count(*) FROM r) < (SELECT sum(CAST(round(rate * 10) AS BIGINT)) FROM r) * n
