-- above_both_location_avgs
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
g AS (SELECT location, sum(CAST(round(rate * 10) AS BIGINT)) AS t, count(*) AS n, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS av FROM r GROUP BY location)
SELECT r.listing_id, r.name, r.location, r.rate, r.votes, CAST(g.t AS DOUBLE) / (10 * g.n) AS location_avg_rating,
       g.av AS location_avg_votes
FROM r JOIN g ON r.location IS NOT DISTINCT FROM g.location
WHERE CAST(round(r.rate * 10) AS BIGINT) * g.n > g.t AND r.votes > g.av
