-- top3_by_score
SELECT listing_id, name, location, rate, votes, score FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY score DESC NULLS LAST, listing_id) AS rn FROM (
    SELECT *, CAST(12 * CAST(round(rate * 10) AS BIGINT) * m + 400 * votes AS DOUBLE) / NULLIF(10 * m, 0) AS score
    FROM (SELECT *, (SELECT max(votes) FROM restaurant_listings WHERE rate IS NOT NULL) AS m FROM restaurant_listings WHERE rate IS NOT NULL)))
WHERE rn <= 3
