-- avg_votes_by_location
SELECT location, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes FROM restaurant_listings GROUP BY location
