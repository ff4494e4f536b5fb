-- cuisine_counts
WITH pieces AS (
  SELECT unnest(list_distinct(list_transform(string_split(cuisines, ','), lambda x: trim(x)))) AS cuisine, rate, votes
  FROM restaurant_listings WHERE cuisines IS NOT NULL)
SELECT cuisine, CAST(count(*) AS BIGINT) AS restaurants, CAST(count(rate) AS BIGINT) AS rated_restaurants,
       CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating,
       CAST(sum(votes) // NULLIF(count(votes), 0) AS BIGINT) AS avg_votes
FROM pieces WHERE cuisine <> '' GROUP BY cuisine
