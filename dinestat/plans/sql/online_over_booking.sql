-- online_over_booking
SELECT location, CAST(count_if(online_order = 'Yes') AS BIGINT) AS online_count,
       CAST(count_if(book_table = 'Yes') AS BIGINT) AS booking_count
FROM restaurant_listings GROUP BY location HAVING count_if(online_order = 'Yes') > count_if(book_table = 'Yes')
