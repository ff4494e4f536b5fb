-- vote_concentration
WITH top AS (
  SELECT location, sum(votes) AS t5 FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST, listing_id) AS rn FROM restaurant_listings)
  WHERE rn <= 5 GROUP BY location),
tot AS (SELECT location, sum(votes) AS s FROM restaurant_listings GROUP BY location)
SELECT top.location, CAST(t5 AS BIGINT) AS top5_votes, CAST(s AS BIGINT) AS location_total_votes,
       CAST((20000 * (t5) + (s)) // NULLIF(2 * (s), 0) AS DOUBLE) / 100 AS top5_contribution_pct
FROM top JOIN tot ON top.location IS NOT DISTINCT FROM tot.location
WHERE 100 * t5 > 30 * s
