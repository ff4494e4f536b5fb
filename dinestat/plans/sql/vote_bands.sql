-- vote_bands
SELECT listing_id, name, votes,
  CASE WHEN votes < 100 THEN 'Low' WHEN votes < 500 THEN 'Medium' WHEN votes < 1000 THEN 'High'
       ELSE 'Very High' END AS vote_category FROM restaurant_listings
