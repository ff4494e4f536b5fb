-- feed_quality_gate
WITH latest AS (
  SELECT * FROM listing_feed
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
    AND row_number() OVER (PARTITION BY source_file, line_no, loaded_at) = 1),
delivered AS (
  UNPIVOT (SELECT source_file, line_no, loaded_at, online_order, book_table, rate, votes, approx_cost_for_two FROM latest)
  ON online_order, book_table, rate, votes, approx_cost_for_two INTO NAME field VALUE raw_value)
SELECT source_file, line_no, field, loaded_at, raw_value,
       CASE WHEN field = 'rate' AND lower(trim(raw_value)) IN ('new', '-', 'n/a') THEN 'unrated'
            WHEN field = 'rate' AND regexp_full_match(trim(raw_value), '[0-9](\.[0-9])? *(/ *5)?') THEN 'out of range'
            ELSE 'malformed' END AS reason
FROM delivered
WHERE trim(raw_value) <> '' AND NOT CASE
  WHEN field IN ('online_order', 'book_table') THEN lower(trim(raw_value)) IN ('yes', 'no')
  WHEN field = 'rate' THEN regexp_full_match(trim(raw_value), '([0-4](\.[0-9])?|5(\.0)?) *(/ *5)?')
  ELSE regexp_full_match(trim(raw_value), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+')
       AND TRY_CAST(replace(trim(raw_value), ',', '') AS BIGINT) IS NOT NULL END
