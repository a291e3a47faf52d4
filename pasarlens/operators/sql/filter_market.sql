WITH chosen AS (SELECT unnest(['Batavia Raya', 'Brang Wetan']) AS name),
places AS (SELECT g.city AS place FROM gazetteer g JOIN chosen c ON g.province = c.name
           UNION SELECT name FROM chosen WHERE name NOT IN (SELECT province FROM gazetteer))
SELECT * FROM products
WHERE subcategory IN ('chocolate', 'candy')
  AND shop_location IN (SELECT place FROM places)
  AND shop_location IN ('Batavia Barat', 'Suroboyo Baru', 'Medanjaya')
