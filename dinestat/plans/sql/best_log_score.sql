-- best_log_score
SELECT listing_id, name, location, rate, votes, performance_score FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY performance_score DESC NULLS LAST, listing_id) AS rn
  FROM (SELECT *, rate * ln(votes + 1) AS performance_score FROM restaurant_listings WHERE rate IS NOT NULL))
WHERE rn = 1
