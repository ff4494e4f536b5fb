-- bottom_three_per_location
SELECT listing_id, name, location, votes, CAST(rn AS BIGINT) AS rn FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY votes ASC NULLS FIRST, listing_id) AS rn FROM restaurant_listings)
WHERE rn <= 3
