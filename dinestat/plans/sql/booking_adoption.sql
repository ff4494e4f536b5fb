-- booking_adoption
SELECT location, CAST((20000 * (count_if(book_table = 'Yes')) + (count(*))) // NULLIF(2 * (count(*)), 0) AS DOUBLE) / 100 AS table_booking_pct
FROM restaurant_listings GROUP BY location
