SELECT DISTINCT p.shop_location AS city
FROM products p JOIN gazetteer g ON p.shop_location = g.city
WHERE g.province IN ('Batavia Raya', 'Banten Lor')
