-- online_low_rated
SELECT location, CAST(sum(CAST(round(rate * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10 * count(rate), 0) AS avg_rating,
       100.0 * count_if(online_order = 'Yes') / count(*) AS online_adoption
FROM restaurant_listings WHERE rate IS NOT NULL GROUP BY location
HAVING 100 * count_if(online_order = 'Yes') > 70 * count(*) AND sum(CAST(round(rate * 10) AS BIGINT)) < 35 * count(*)
