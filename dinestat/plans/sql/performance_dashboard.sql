-- performance_dashboard
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
m AS (SELECT *,
        rank() OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST) AS rk,
        sum(CAST(round(rate * 10) AS BIGINT)) OVER w AS t, count(*) OVER w AS n,
        sum(votes) OVER w AS vs, sum(votes) OVER w // NULLIF(count(votes) OVER w, 0) AS av
      FROM r WINDOW w AS (PARTITION BY location)),
d AS (SELECT *, CAST(round(rate * 10) AS BIGINT) * n - t AS dn FROM m)
SELECT name, location, rate, votes, CAST(rk AS BIGINT) AS location_rank,
  CAST((2 * 100 * t + 10 * n) // (2 * 10 * n) AS DOUBLE) / 100 AS location_avg_rating,
  CAST(av AS BIGINT) AS location_avg_votes,
  sign(dn) * CAST((2 * 100 * abs(dn) + 10 * n) // (2 * 10 * n) AS DOUBLE) / 100 AS rating_difference,
  CAST(votes - av AS BIGINT) AS vote_difference,
  CAST((20000 * (votes) + (vs)) // NULLIF(2 * (vs), 0) AS DOUBLE) / 100 AS vote_contribution_pct,
  online_order, book_table,
  CASE WHEN rate >= 4 AND votes >= av THEN 'Star Performer'
       WHEN rate >= 4 AND votes < av THEN 'High Rated - Low Reach'
       WHEN votes >= av THEN 'High Reach - Low Rated'
       ELSE 'Underperformer' END AS performance_segment
FROM d
