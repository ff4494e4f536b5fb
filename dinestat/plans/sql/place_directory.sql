-- place_directory
WITH matched AS (
  SELECT *, nfc_normalize(trim(lower(name))) AS n, nfc_normalize(trim(lower(location))) AS l FROM restaurant_listings),
best AS (
  SELECT * FROM matched WHERE n <> '' AND l <> ''
  QUALIFY row_number() OVER (PARTITION BY n, l ORDER BY votes DESC NULLS LAST, listing_id) = 1),
sizes AS (
  SELECT n, l, count(*) AS delivered_rows, count(DISTINCT listing_id) AS listings,
         coalesce(list_sort(list(DISTINCT listed_type) FILTER (listed_type IS NOT NULL)), []) AS listed_types
  FROM matched GROUP BY n, l)
SELECT name, location, delivered_rows, listings, listed_types, rest_type, cuisines, online_order, book_table, rate, votes, approx_cost
FROM best JOIN sizes USING (n, l)
