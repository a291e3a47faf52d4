SELECT product_url, price,
       CASE WHEN price < 15000 THEN 'cheap' WHEN price > 75000 THEN 'expensive' ELSE 'mid' END AS fixed_bucket
FROM products
