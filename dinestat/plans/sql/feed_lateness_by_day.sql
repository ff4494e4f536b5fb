-- feed_lateness_by_day
WITH loads AS (
  SELECT source_file, loaded_at, count(*) AS lines,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS drop_day
  FROM listing_feed GROUP BY source_file, loaded_at),
numbered AS (
  SELECT *, date_diff('day', drop_day, CAST(loaded_at AS DATE)) AS days_late,
         row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS delivery_number
  FROM loads)
SELECT drop_day, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS loads,
       CAST(count(*) FILTER (WHERE delivery_number > 1) AS BIGINT) AS redeliveries,
       avg(days_late) AS avg_days_late, CAST(max(days_late) AS BIGINT) AS max_days_late,
       CAST(sum(lines) AS BIGINT) AS lines
FROM numbered GROUP BY drop_day
