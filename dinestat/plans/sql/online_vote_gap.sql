-- online_vote_gap
WITH g AS (
  SELECT location,
         CAST(sum(votes) FILTER (WHERE online_order = 'Yes') AS DOUBLE)
           / NULLIF(count(votes) FILTER (WHERE online_order = 'Yes'), 0) AS online_avg_votes,
         CAST(sum(votes) FILTER (WHERE online_order = 'No') AS DOUBLE)
           / NULLIF(count(votes) FILTER (WHERE online_order = 'No'), 0) AS offline_avg_votes
  FROM restaurant_listings GROUP BY location)
SELECT *, online_avg_votes - offline_avg_votes AS vote_difference FROM g
WHERE online_avg_votes > offline_avg_votes
