-- unbeaten_places
WITH matched AS (
  SELECT *, nfc_normalize(trim(lower(name))) AS n, nfc_normalize(trim(lower(location))) AS l FROM restaurant_listings),
places AS (
  SELECT * FROM (
    SELECT * FROM matched WHERE n <> '' AND l <> ''
    QUALIFY row_number() OVER (PARTITION BY n, l ORDER BY votes DESC NULLS LAST, listing_id) = 1)
  WHERE rate IS NOT NULL AND votes IS NOT NULL AND approx_cost IS NOT NULL)
SELECT name, location, cuisines, rate, votes, approx_cost FROM places p
WHERE NOT EXISTS (
  SELECT 1 FROM places q
  WHERE q.l = p.l AND q.rate >= p.rate AND q.votes >= p.votes AND q.approx_cost <= p.approx_cost
    AND (q.rate > p.rate OR q.votes > p.votes OR q.approx_cost < p.approx_cost))
