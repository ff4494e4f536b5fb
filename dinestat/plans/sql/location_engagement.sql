-- location_engagement
SELECT location, CAST(count(*) AS BIGINT) AS restaurants,
       CAST(sum(votes) AS BIGINT) AS total_votes, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes
FROM restaurant_listings GROUP BY location
