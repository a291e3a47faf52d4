SELECT product_url, product_name, subcategory, price, sold_count, estimated_revenue, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, price * sold_count AS estimated_revenue,
             row_number() OVER (ORDER BY price * sold_count DESC, product_url ASC) AS rank
      FROM products) t
WHERE rank <= 200
