-- best_listing_per_name
SELECT listing_id, name, location, rate, votes, CAST(rn AS BIGINT) AS rn FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY votes DESC NULLS LAST, listing_id) AS rn FROM restaurant_listings)
WHERE rn = 1
