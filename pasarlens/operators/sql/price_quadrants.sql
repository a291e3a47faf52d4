WITH t AS (
  SELECT product_url, price, sold_count / 30.0 AS demand
  FROM (SELECT *, row_number() OVER (ORDER BY price * sold_count DESC, product_url ASC) AS rank
        FROM products) x
  WHERE rank <= 200),
m AS (SELECT median(demand) AS md, median(price) AS mp FROM t)
SELECT product_url, demand, price,
       CASE WHEN demand >= md AND price >= mp THEN 'High Value'
            WHEN demand >= md AND price < mp THEN 'Budget Volume'
            WHEN demand < md AND price >= mp THEN 'Expensive Niche' ELSE 'Avoid' END AS quadrant
FROM t, m
