-- similar_restaurants
WITH places AS (
  SELECT name, location, nfc_normalize(trim(lower(name))) AS n, nfc_normalize(trim(lower(location))) AS l, rate, votes,
         list_distinct(list_filter(list_transform(string_split(cuisines, ','), lambda c: trim(c)), lambda c: c <> '')) AS items
  FROM restaurant_listings WHERE n <> '' AND l <> ''
  QUALIFY row_number() OVER (PARTITION BY n, l ORDER BY votes DESC NULLS LAST, listing_id) = 1),
pairs AS (
  SELECT a.name, a.location, b.name AS similar_name, b.rate AS similar_rate, b.votes AS similar_votes,
         len(list_intersect(a.items, b.items)) AS shared, shared / (len(a.items) + len(b.items) - shared) AS similarity
  FROM places a JOIN places b ON a.l = b.l AND a.n <> b.n AND list_has_any(a.items, b.items))
SELECT name, location,
       row_number() OVER (PARTITION BY name, location ORDER BY similarity DESC, similar_rate DESC NULLS LAST,
                          similar_votes DESC NULLS LAST, similar_name) AS position,
       similar_name, similarity, similar_rate, similar_votes
FROM pairs QUALIFY position <= 5
