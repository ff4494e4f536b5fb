-- online_adoption
SELECT location, CAST(count(*) AS BIGINT) AS total_restaurants,
       CAST(count_if(online_order = 'Yes') AS BIGINT) AS online_restaurants,
       CAST((20000 * (count_if(online_order = 'Yes')) + (count(*))) // NULLIF(2 * (count(*)), 0) AS DOUBLE) / 100 AS online_adoption_pct
FROM restaurant_listings GROUP BY location
