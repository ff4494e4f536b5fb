-- vote_jumps
WITH latest AS (
  SELECT * FROM listing_feed
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)),
clean AS (
  SELECT NULLIF(trim(name), '') AS name, NULLIF(trim(location), '') AS location,
         CASE WHEN regexp_full_match(trim(votes), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(trim(votes), ',', '') AS BIGINT) END AS votes,
         TRY_CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
  FROM latest),
days AS (
  SELECT name, location, day, max(votes) AS votes FROM clean
  WHERE name IS NOT NULL AND location IS NOT NULL AND votes IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(day) OVER w AS previous_day, lag(votes) OVER w AS previous_votes, abs(votes - lag(votes) OVER w) AS size
  FROM days WINDOW w AS (PARTITION BY name, location ORDER BY day)),
usual AS (
  SELECT *, avg(size) OVER w AS usual_change, count(size) OVER w AS earlier FROM changes
  WINDOW w AS (PARTITION BY name, location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT name, location, day, previous_day, previous_votes, votes, usual_change
FROM usual WHERE earlier >= 2 AND size > 5 * usual_change
