SELECT subcategory, shop_location, price_bucket,
       CAST(grouping(subcategory, shop_location, price_bucket) AS INTEGER) AS grouping_id,
       CAST(sum(sold_count) AS BIGINT) AS total_sold, avg(sold_count) AS avg_sold, count(*) AS product_count
FROM products GROUP BY CUBE (subcategory, shop_location, price_bucket)
