-- location_leaderboard
SELECT listing_id, name, location, votes,
  CAST(rank() OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST) AS BIGINT) AS location_rank,
  CAST(sum(votes) OVER w // NULLIF(count(votes) OVER w, 0) AS BIGINT) AS avg_location_votes,
  CAST((20000 * (votes) + (sum(votes) OVER w)) // NULLIF(2 * (sum(votes) OVER w), 0) AS DOUBLE) / 100 AS vote_contribution_pct,
  votes - lag(votes) OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST, listing_id) AS difference_from_previous
FROM restaurant_listings WINDOW w AS (PARTITION BY location)
