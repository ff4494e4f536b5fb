-- location_type_totals
SELECT location, rest_type, listed_type, GROUPING(location) = 1 AS all_locations, GROUPING(rest_type) = 1 AS all_rest_types,
       GROUPING(listed_type) = 1 AS all_listed_types, count(*) AS restaurant_count, count(rate) AS rated_count,
       sum(CAST(round(rate * 10) AS BIGINT)) / (10.0 * NULLIF(count(rate), 0)) AS avg_rating,
       CAST(sum(votes) AS BIGINT) AS total_votes, CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes
FROM restaurant_listings GROUP BY CUBE (location, rest_type, listed_type)
