-- above_location_avg_join
SELECT l.listing_id, l.name, l.location, l.votes, g.avg_votes
FROM restaurant_listings l JOIN (SELECT location, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes FROM restaurant_listings GROUP BY location) g
ON l.location = g.location WHERE l.votes > g.avg_votes
