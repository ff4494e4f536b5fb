-- top_type_per_location
SELECT location, rest_type, total_votes FROM (
  SELECT location, rest_type, CAST(sum(votes) AS BIGINT) AS total_votes,
         rank() OVER (PARTITION BY location ORDER BY sum(votes) DESC NULLS LAST) AS rk
  FROM restaurant_listings GROUP BY location, rest_type)
WHERE rk = 1
