WITH g AS (
  SELECT listed_type, count(*) AS n, count(rate) AS rated_count,
         sum(CAST(round(rate * 10) AS BIGINT))::DOUBLE / nullif(count(rate) * 10, 0) AS avg_rating,
         CAST(sum(votes) // nullif(count(votes), 0) AS BIGINT) AS avg_votes,
         CAST(sum(approx_cost) // nullif(count(approx_cost), 0) AS BIGINT) AS avg_cost,
         count(*) FILTER (WHERE online_order = 'Yes') AS online,
         count(*) FILTER (WHERE book_table = 'Yes') AS booking
  FROM restaurant_listings GROUP BY listed_type
)
SELECT listed_type, n AS restaurant_count,
       ((20000 * n + t) // (2 * t))::DOUBLE / 100 AS share_pct, rated_count, avg_rating, avg_votes, avg_cost,
       ((20000 * online + n) // (2 * n))::DOUBLE / 100 AS online_pct,
       ((20000 * booking + n) // (2 * n))::DOUBLE / 100 AS booking_pct
FROM g, (SELECT count(*) AS t FROM restaurant_listings)
