-- gap_to_type_avg
SELECT l.listing_id, l.name, l.rest_type, l.votes, g.a AS avg_votes, l.votes - g.a AS difference
FROM restaurant_listings l JOIN (SELECT rest_type, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS a FROM restaurant_listings GROUP BY rest_type) g
ON l.rest_type = g.rest_type
