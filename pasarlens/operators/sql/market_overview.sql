SELECT count(*) AS listings, count(DISTINCT shop_name) AS shops, count(DISTINCT shop_location) AS locations
FROM products
