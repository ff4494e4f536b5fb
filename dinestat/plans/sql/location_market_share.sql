-- location_market_share
WITH g AS (SELECT location, count(*) AS n FROM restaurant_listings GROUP BY location),
t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT location, CAST(n AS BIGINT) AS restaurant_count, CAST((20000 * (n) + (total)) // NULLIF(2 * (total), 0) AS DOUBLE) / 100 AS market_share_percent
FROM t ORDER BY n DESC, location ASC NULLS FIRST LIMIT 10
