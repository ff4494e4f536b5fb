-- listing_history
WITH latest AS (
  SELECT * FROM listing_feed
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)),
clean AS (
  SELECT NULLIF(trim(name), '') AS name,
         NULLIF(trim(location), '') AS location,
         NULLIF(trim(rest_type), '') AS rest_type,
         NULLIF(trim(cuisines), '') AS cuisines,
         CASE lower(trim(online_order)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS online_order,
         CASE lower(trim(book_table)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS book_table,
         CASE WHEN regexp_full_match(trim(rate), '[0-9](\.[0-9])? *(/ *5)?') AND CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) BETWEEN 0 AND 5 THEN CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) END AS rate,
         CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END AS votes,
         CASE WHEN regexp_full_match(trim(approx_cost_for_two), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(approx_cost_for_two), ',', '') AS BIGINT) END AS approx_cost,
         NULLIF(trim(listed_in_type), '') AS listed_type,
         source_file, line_no, TRY_CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
  FROM latest),
days AS (
  SELECT *, md5(concat_ws('|', coalesce(rest_type, '~'), coalesce(cuisines, '~'), coalesce(online_order, '~'), coalesce(book_table, '~'),
                          coalesce(rate::VARCHAR, '~'), coalesce(votes::VARCHAR, '~'), coalesce(approx_cost::VARCHAR, '~'))) AS held
  FROM clean WHERE name IS NOT NULL AND location IS NOT NULL AND listed_type IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, location, listed_type, day ORDER BY source_file DESC, line_no DESC) = 1),
versions AS (
  SELECT * FROM days
  QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY name, location, listed_type ORDER BY day))
SELECT name, location, listed_type, day AS valid_from,
       lead(day) OVER (PARTITION BY name, location, listed_type ORDER BY day) AS valid_to,
       rest_type, cuisines, online_order, book_table, rate, votes, approx_cost
FROM versions
