WITH names AS (SELECT city AS n FROM gazetteer UNION SELECT province FROM gazetteer),
tokens AS (SELECT DISTINCT regexp_replace(lower(n), '^kab\. ', '') AS tok FROM names WHERE n IS NOT NULL)
SELECT r.* FROM raw_listings r
WHERE r.shop_location IS NOT NULL AND r.shop_location <> ''
  AND EXISTS (SELECT 1 FROM tokens WHERE tok <> '' AND contains(lower(r.shop_location), tok))
