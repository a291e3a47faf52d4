SELECT subcategory, count(*) AS listings, count(DISTINCT shop_name) AS shops, avg(price) AS mean_price,
       avg(rating) AS mean_rating, CAST(sum(sold_count) AS BIGINT) AS units
FROM products GROUP BY ROLLUP (subcategory)
