-- type_averages
SELECT rest_type, CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes
FROM restaurant_listings WHERE rate IS NOT NULL GROUP BY rest_type
