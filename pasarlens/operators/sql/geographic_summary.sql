SELECT shop_location, count(*) AS listing_count, count(DISTINCT shop_name) AS shop_count,
       CAST(sum(sold_count) AS BIGINT) AS total_sold, avg(price) AS avg_price,
       CAST(row_number() OVER (ORDER BY count(*) DESC, shop_location ASC NULLS LAST) AS INTEGER) AS rank
FROM products GROUP BY shop_location
