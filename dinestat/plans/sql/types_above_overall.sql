-- types_above_overall
WITH r AS (SELECT * FROM restaurant_listings WHERE rate IS NOT NULL),
o AS (SELECT CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS ar, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS av FROM r),
g AS (SELECT rest_type, CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes FROM r GROUP BY rest_type)
SELECT g.* FROM g, o WHERE g.avg_rating > o.ar AND g.avg_votes > o.av
