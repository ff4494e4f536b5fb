-- top_locations_by_votes
SELECT location, CAST(sum(votes) AS BIGINT) AS total_votes FROM restaurant_listings
GROUP BY location ORDER BY total_votes DESC NULLS LAST, location ASC NULLS FIRST LIMIT 10
