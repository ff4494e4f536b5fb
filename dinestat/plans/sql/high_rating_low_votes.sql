-- high_rating_low_votes
SELECT listing_id, name, location, rate, votes FROM restaurant_listings
WHERE rate IS NOT NULL AND rate >= 4
  AND votes < (SELECT quantile_cont(votes, 0.25) FROM restaurant_listings WHERE rate IS NOT NULL)
