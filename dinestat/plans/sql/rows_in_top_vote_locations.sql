-- rows_in_top_vote_locations
SELECT listing_id, name, location, votes FROM restaurant_listings
WHERE location IN (SELECT location FROM restaurant_listings GROUP BY location
                   ORDER BY sum(votes) DESC NULLS LAST, location ASC NULLS FIRST LIMIT 5)
