-- highest_votes
SELECT listing_id, name, location, votes FROM restaurant_listings
WHERE votes = (SELECT max(votes) FROM restaurant_listings)
