-- top_listing_per_location
SELECT listing_id, name, location, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST, listing_id) AS rn FROM restaurant_listings)
WHERE rn = 1
