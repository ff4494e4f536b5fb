-- dashboard_refresh
WITH latest AS (
  SELECT * FROM listing_feed
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
      AND row_number() OVER (PARTITION BY source_file, loaded_at, line_no) = 1),
clean AS (
  SELECT NULLIF(trim(location), '') AS location,
         CASE WHEN regexp_full_match(trim(rate), '[0-9](\.[0-9])? *(/ *5)?') AND CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) BETWEEN 0 AND 5
              THEN CAST(regexp_extract(trim(rate), '^[0-9](\.[0-9])?') AS DOUBLE) END AS rate,
         CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END AS votes
  FROM latest)
SELECT location, count(*) AS rated_count, sum(CAST(round(rate * 10) AS BIGINT)) / (10.0 * count(*)) AS location_avg_rating,
       CAST(sum(votes) AS BIGINT) AS location_total_votes, CAST(sum(votes) // count(votes) AS BIGINT) AS location_avg_votes
FROM clean WHERE rate IS NOT NULL GROUP BY location
