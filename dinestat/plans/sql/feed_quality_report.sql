-- feed_quality_report
SELECT 'name' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(name IS NULL OR trim(name) = '') AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(name IS NULL OR trim(name) = '') - 0 AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'online_order' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(online_order IS NULL OR trim(online_order) = '') AS BIGINT) AS missing_rows,
       CAST(count_if(NOT (online_order IS NULL OR trim(online_order) = '') AND (CASE lower(trim(online_order)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(online_order IS NULL OR trim(online_order) = '') - count_if(NOT (online_order IS NULL OR trim(online_order) = '') AND (CASE lower(trim(online_order)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'book_table' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(book_table IS NULL OR trim(book_table) = '') AS BIGINT) AS missing_rows,
       CAST(count_if(NOT (book_table IS NULL OR trim(book_table) = '') AND (CASE lower(trim(book_table)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(book_table IS NULL OR trim(book_table) = '') - count_if(NOT (book_table IS NULL OR trim(book_table) = '') AND (CASE lower(trim(book_table)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END) IS NULL) AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'rate' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(rate IS NULL OR trim(rate) = '') AS BIGINT) AS missing_rows,
       CAST(count_if(NOT (rate IS NULL OR trim(rate) = '') AND (CASE WHEN regexp_full_match(trim(rate), '[0-9](\.[0-9])? *(/ *5)?') AND CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) BETWEEN 0 AND 5 THEN CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) END) IS NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(rate IS NULL OR trim(rate) = '') - count_if(NOT (rate IS NULL OR trim(rate) = '') AND (CASE WHEN regexp_full_match(trim(rate), '[0-9](\.[0-9])? *(/ *5)?') AND CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) BETWEEN 0 AND 5 THEN CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) END) IS NULL) AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'votes' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(votes IS NULL OR trim(votes) = '') AS BIGINT) AS missing_rows,
       CAST(count_if(NOT (votes IS NULL OR trim(votes) = '') AND (CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END) IS NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(votes IS NULL OR trim(votes) = '') - count_if(NOT (votes IS NULL OR trim(votes) = '') AND (CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END) IS NULL) AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'approx_cost_for_two' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(approx_cost_for_two IS NULL OR trim(approx_cost_for_two) = '') AS BIGINT) AS missing_rows,
       CAST(count_if(NOT (approx_cost_for_two IS NULL OR trim(approx_cost_for_two) = '') AND (CASE WHEN regexp_full_match(trim(approx_cost_for_two), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(approx_cost_for_two), ',', '') AS BIGINT) END) IS NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(approx_cost_for_two IS NULL OR trim(approx_cost_for_two) = '') - count_if(NOT (approx_cost_for_two IS NULL OR trim(approx_cost_for_two) = '') AND (CASE WHEN regexp_full_match(trim(approx_cost_for_two), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(approx_cost_for_two), ',', '') AS BIGINT) END) IS NULL) AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'listed_in_type' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(listed_in_type IS NULL OR trim(listed_in_type) = '') AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(listed_in_type IS NULL OR trim(listed_in_type) = '') - 0 AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'location' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(location IS NULL OR trim(location) = '') AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(location IS NULL OR trim(location) = '') - 0 AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'rest_type' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(rest_type IS NULL OR trim(rest_type) = '') AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(rest_type IS NULL OR trim(rest_type) = '') - 0 AS BIGINT) AS valid_rows
FROM listing_feed
UNION ALL
SELECT 'cuisines' AS field, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(cuisines IS NULL OR trim(cuisines) = '') AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS invalid_rows,
       CAST(count(*) - count_if(cuisines IS NULL OR trim(cuisines) = '') - 0 AS BIGINT) AS valid_rows
FROM listing_feed
