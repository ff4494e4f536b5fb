-- above_location_and_type
SELECT l.listing_id, l.name, l.location, l.rest_type, l.votes,
       a.v AS avg_location_votes, b.v AS avg_type_votes
FROM restaurant_listings l
JOIN (SELECT location, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS v FROM restaurant_listings GROUP BY location) a ON l.location = a.location
JOIN (SELECT rest_type, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS v FROM restaurant_listings GROUP BY rest_type) b ON l.rest_type = b.rest_type
WHERE l.votes > a.v AND l.votes > b.v
