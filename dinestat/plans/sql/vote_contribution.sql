-- vote_contribution
SELECT l.listing_id, l.name, l.location, l.votes, CAST(g.s AS BIGINT) AS location_total_votes,
       CAST((20000 * (l.votes) + (g.s)) // NULLIF(2 * (g.s), 0) AS DOUBLE) / 100 AS vote_contribution_pct
FROM restaurant_listings l JOIN (SELECT location, sum(votes) AS s FROM restaurant_listings GROUP BY location) g
ON l.location IS NOT DISTINCT FROM g.location
