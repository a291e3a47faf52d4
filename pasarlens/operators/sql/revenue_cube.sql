SELECT subcategory, price_bucket, CAST(grouping(subcategory, price_bucket) AS INTEGER) AS grouping_id,
       CAST(sum(price * sold_count) AS BIGINT) AS total_revenue, avg(price) AS avg_price,
       avg(price * sold_count) AS avg_revenue
FROM products GROUP BY CUBE (subcategory, price_bucket)
