-- feed_delivery_report
WITH loads AS (
  SELECT source_file, loaded_at, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines
  FROM listing_feed GROUP BY source_file, loaded_at)
SELECT source_file, loaded_at,
       TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS drop_day,
       CAST(date_diff('day', TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE),
                      CAST(loaded_at AS DATE)) AS BIGINT) AS days_late,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS BIGINT) AS delivery_number,
       CAST(lines AS BIGINT) AS lines, CAST(distinct_lines AS BIGINT) AS distinct_lines,
       CAST(lines - distinct_lines AS BIGINT) AS repeated_lines
FROM loads
