SELECT CASE WHEN trim(shop_province) = '' THEN NULL ELSE shop_province END AS shop_province, count(*) AS listings
FROM products GROUP BY 1
