-- rating_bands
SELECT listing_id, name, rate,
  CASE WHEN rate >= 4.5 THEN 'Excellent' WHEN rate >= 4.0 THEN 'Very Good' WHEN rate >= 3.5 THEN 'Good'
       WHEN rate >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_category
FROM restaurant_listings WHERE rate IS NOT NULL
