-- current_feed_lines
SELECT * FROM listing_feed
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) = 1
