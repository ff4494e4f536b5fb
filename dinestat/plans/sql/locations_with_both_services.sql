-- locations_with_both_services
SELECT location FROM restaurant_listings GROUP BY location
HAVING count_if(online_order = 'Yes') > 0 AND count_if(book_table = 'Yes') > 0
