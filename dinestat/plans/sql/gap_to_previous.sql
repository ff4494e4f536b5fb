-- gap_to_previous
SELECT listing_id, name, location, votes, previous_votes, votes - previous_votes AS vote_difference
FROM (SELECT *, lag(votes) OVER (PARTITION BY location ORDER BY votes DESC NULLS LAST, listing_id) AS previous_votes
      FROM restaurant_listings)
