-- global_vote_ranks
SELECT listing_id, name, votes,
  CAST(rank() OVER (ORDER BY votes DESC NULLS LAST) AS BIGINT) AS rank_no,
  CAST(dense_rank() OVER (ORDER BY votes DESC NULLS LAST) AS BIGINT) AS dense_rank_no,
  CAST(row_number() OVER (ORDER BY votes DESC NULLS LAST, listing_id) AS BIGINT) AS row_number_no
FROM restaurant_listings
