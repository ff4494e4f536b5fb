-- service_counts
SELECT location, CAST(count_if(online_order = 'Yes') AS BIGINT) AS online_order_restaurants,
       CAST(count_if(book_table = 'Yes') AS BIGINT) AS table_booking_restaurants
FROM restaurant_listings GROUP BY location
