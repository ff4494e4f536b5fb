-- listing_scan
SELECT * FROM restaurant_listings
