-- steadied_location_ratings
WITH rated AS (
  SELECT location, rate, avg(rate) OVER (PARTITION BY location) AS m, avg(rate) OVER () AS overall FROM restaurant_listings WHERE rate IS NOT NULL),
per_location AS (
  SELECT location, count(*)::DOUBLE AS n, any_value(m) AS m, any_value(overall) AS overall, sum((rate - m) ** 2) AS ss FROM rated GROUP BY location),
parts AS (
  SELECT sum(ss) / NULLIF(sum(n) - count(*), 0) AS w, sum(n * (m - overall) ** 2) / NULLIF(count(*) - 1, 0) AS b,
         (sum(n) - sum(n * n) / sum(n)) / NULLIF(count(*) - 1, 0) AS c FROM per_location)
SELECT location, CAST(n AS BIGINT) AS rated_count, m AS avg_rating,
       CASE WHEN (b - w) / c > 0 THEN overall + (m - overall) * n * ((b - w) / c) / (n * ((b - w) / c) + w) ELSE overall END AS steadied_rating
FROM per_location, parts
