SELECT subcategory, count(*) AS product_count, CAST(sum(sold_count) AS BIGINT) AS total_sold,
       avg(price) AS avg_price, avg(rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY sum(sold_count) DESC, subcategory ASC NULLS LAST) AS INTEGER) AS rank
FROM products GROUP BY subcategory
