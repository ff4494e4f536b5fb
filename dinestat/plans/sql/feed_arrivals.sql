-- feed_arrivals
SELECT date_trunc('hour', loaded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS line_count, count(DISTINCT source_file) AS file_count
FROM (SELECT DISTINCT source_file, line_no, loaded_at::TIMESTAMPTZ AS loaded_at FROM listing_feed)
GROUP BY 1
