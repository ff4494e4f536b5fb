-- Typed columns of clean_current_feed (all but the open-valued listing_id)
WITH current AS (
  SELECT * FROM listing_feed
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) = 1)
SELECT NULLIF(trim(name), '') AS name,
       NULLIF(trim(location), '') AS location,
       NULLIF(trim(rest_type), '') AS rest_type,
       NULLIF(trim(cuisines), '') AS cuisines,
       CASE lower(trim(online_order)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS online_order,
       CASE lower(trim(book_table)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS book_table,
       CASE WHEN regexp_full_match(trim(rate), '[0-9](\.[0-9])? *(/ *5)?') AND CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) BETWEEN 0 AND 5 THEN CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) END AS rate,
       CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END AS votes,
       CASE WHEN regexp_full_match(trim(approx_cost_for_two), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(approx_cost_for_two), ',', '') AS BIGINT) END AS approx_cost,
       NULLIF(trim(listed_in_type), '') AS listed_type
FROM current
