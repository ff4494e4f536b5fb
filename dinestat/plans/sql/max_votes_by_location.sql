-- max_votes_by_location
SELECT location, max(votes) AS maximum_votes FROM restaurant_listings GROUP BY location
