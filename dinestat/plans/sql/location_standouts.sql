-- location_standouts
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
g AS (SELECT location, quantile_cont(rate, 0.9) AS rating_90th, quantile_cont(votes, 0.9) AS votes_90th
      FROM r GROUP BY location)
SELECT r.listing_id, r.name, r.location, r.rate, r.votes, g.rating_90th, CAST(g.votes_90th AS DOUBLE) AS votes_90th
FROM r JOIN g ON r.location IS NOT DISTINCT FROM g.location
WHERE r.rate >= g.rating_90th AND r.votes >= g.votes_90th
