-- above_location_avg_window
SELECT l.listing_id, l.name, l.location, l.votes, g.a AS location_avg_votes,
       l.votes - g.a AS difference
FROM restaurant_listings l JOIN (SELECT location, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS a FROM restaurant_listings GROUP BY location) g
ON l.location IS NOT DISTINCT FROM g.location WHERE l.votes > g.a
