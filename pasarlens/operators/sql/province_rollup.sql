WITH loc AS (SELECT shop_location, count(*) AS listings, sum(sold_count) AS units FROM products GROUP BY 1),
g AS (SELECT *, row_number() OVER (ORDER BY priority, place_id) AS o FROM gazetteer WHERE city IS NOT NULL),
m AS (
  SELECT l.shop_location, l.listings, l.units,
         coalesce((SELECT province FROM g WHERE g.city = l.shop_location ORDER BY o LIMIT 1),
                  (SELECT province FROM g WHERE contains(g.city, l.shop_location) OR contains(l.shop_location, g.city)
                   ORDER BY o LIMIT 1), 'Lainnya') AS province
  FROM loc l WHERE l.shop_location IS NOT NULL
  UNION ALL SELECT shop_location, listings, units, 'Lainnya' FROM loc WHERE shop_location IS NULL)
SELECT province, CAST(sum(listings) AS BIGINT) AS listings, CAST(sum(units) AS BIGINT) AS units FROM m GROUP BY province
