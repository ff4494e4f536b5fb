-- with_location_count
SELECT l.listing_id, l.name, l.location, l.votes, CAST(g.n AS BIGINT) AS restaurant_count
FROM restaurant_listings l JOIN (SELECT location, count(*) AS n FROM restaurant_listings GROUP BY location) g ON l.location = g.location
