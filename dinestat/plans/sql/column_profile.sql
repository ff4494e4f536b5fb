-- column_profile
SELECT c.column_name, CAST(c.ordinal AS BIGINT) AS ordinal, c.data_type, CAST(u.n AS BIGINT) AS null_count
FROM (VALUES
  ('listing_id', 1, 'bigint'), ('name', 2, 'string'), ('location', 3, 'string'),
  ('rest_type', 4, 'string'), ('cuisines', 5, 'string'), ('online_order', 6, 'string'),
  ('book_table', 7, 'string'), ('rate', 8, 'double'), ('votes', 9, 'bigint'),
  ('approx_cost', 10, 'bigint'), ('listed_type', 11, 'string')) AS c(column_name, ordinal, data_type)
JOIN (
  UNPIVOT (SELECT count_if(listing_id IS NULL) AS listing_id, count_if(name IS NULL) AS name,
                  count_if(location IS NULL) AS location, count_if(rest_type IS NULL) AS rest_type,
                  count_if(cuisines IS NULL) AS cuisines, count_if(online_order IS NULL) AS online_order,
                  count_if(book_table IS NULL) AS book_table, count_if(rate IS NULL) AS rate,
                  count_if(votes IS NULL) AS votes, count_if(approx_cost IS NULL) AS approx_cost,
                  count_if(listed_type IS NULL) AS listed_type FROM restaurant_listings)
  ON COLUMNS(*) INTO NAME column_name VALUE n
) AS u ON u.column_name = c.column_name
