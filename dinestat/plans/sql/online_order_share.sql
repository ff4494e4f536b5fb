-- online_order_share
SELECT CAST((20000 * (count_if(online_order = 'Yes')) + (count(*))) // NULLIF(2 * (count(*)), 0) AS DOUBLE) / 100 AS online_order_percentage FROM restaurant_listings
