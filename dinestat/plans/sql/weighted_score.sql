-- weighted_score
SELECT listing_id, name, location, rate, votes,
  CAST((2 * 100 * (12 * CAST(round(rate * 10) AS BIGINT) * m + 400 * votes) + 10 * m) // NULLIF(2 * 10 * m, 0) AS DOUBLE) / 100
    AS performance_score
FROM (SELECT *, (SELECT max(votes) FROM restaurant_listings WHERE rate IS NOT NULL) AS m FROM restaurant_listings WHERE rate IS NOT NULL)
