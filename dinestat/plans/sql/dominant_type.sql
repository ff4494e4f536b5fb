-- dominant_type
SELECT location, rest_type, type_votes, location_votes,
       100.0 * type_votes / NULLIF(location_votes, 0) AS contribution_pct FROM (
  SELECT location, rest_type, CAST(sum(votes) AS BIGINT) AS type_votes,
         CAST(sum(sum(votes)) OVER (PARTITION BY location) AS BIGINT) AS location_votes,
         rank() OVER (PARTITION BY location ORDER BY sum(votes) DESC NULLS LAST) AS rk
  FROM restaurant_listings GROUP BY location, rest_type)
WHERE rk = 1 AND 2 * type_votes > location_votes
