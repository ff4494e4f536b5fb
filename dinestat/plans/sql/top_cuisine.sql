-- top_cuisine
SELECT location, cuisines, total_votes FROM (
  SELECT location, cuisines, CAST(sum(votes) AS BIGINT) AS total_votes,
         rank() OVER (PARTITION BY location ORDER BY sum(votes) DESC NULLS LAST) AS rk
  FROM restaurant_listings WHERE cuisines IS NOT NULL GROUP BY location, cuisines)
WHERE rk = 1
