-- outperformer_share
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
g AS (SELECT location, sum(CAST(round(rate * 10) AS BIGINT)) AS t, count(*) AS n FROM r GROUP BY location),
c AS (SELECT r.location, count(*) AS n, count_if(CAST(round(r.rate * 10) AS BIGINT) * g.n > g.t) AS a
      FROM r JOIN g ON r.location IS NOT DISTINCT FROM g.location GROUP BY r.location)
SELECT location, CAST(n AS BIGINT) AS total_restaurants, CAST(a AS BIGINT) AS above_average_restaurants,
       CAST((20000 * (a) + (n)) // NULLIF(2 * (n), 0) AS DOUBLE) / 100 AS above_average_pct FROM c
