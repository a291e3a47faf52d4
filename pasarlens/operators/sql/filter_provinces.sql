WITH chosen AS (SELECT unnest(['Pasundan Kulon', 'Medanjaya']) AS name),
places AS (SELECT g.city AS place FROM gazetteer g JOIN chosen c ON g.province = c.name
           UNION SELECT name FROM chosen WHERE name NOT IN (SELECT province FROM gazetteer))
SELECT product_url, shop_location FROM products WHERE shop_location IN (SELECT place FROM places)
