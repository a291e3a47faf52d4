SELECT 'subcategory' AS kind, subcategory AS name, CAST(NULL AS VARCHAR[]) AS cities
FROM (SELECT DISTINCT subcategory FROM products WHERE subcategory IS NOT NULL) s
UNION ALL
SELECT 'province', g.province, list_sort(list(DISTINCT g.city))
FROM (SELECT DISTINCT city, province FROM gazetteer) g
JOIN (SELECT DISTINCT shop_location FROM products) p ON p.shop_location = g.city
GROUP BY g.province
