SELECT product_url, product_name, subcategory, sold_count, price, shop_location, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY sold_count DESC, product_url ASC) AS rank FROM products) t
WHERE rank <= 20
