SELECT product_url, product_name, subcategory, sold_count,
       CAST(round(sold_count / 30.0, 1) AS DOUBLE) AS daily_sold, rating, price, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY sold_count DESC, product_url ASC) AS rank
      FROM products WHERE rating > 0) t
WHERE rank <= 200
