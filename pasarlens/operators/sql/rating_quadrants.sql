WITH t AS (
  SELECT product_url, rating,
         CASE WHEN round(sold_count / 30.0, 1) = 0 THEN sold_count / 30.0
              ELSE round(sold_count / 30.0, 1) END AS demand
  FROM (SELECT *, row_number() OVER (ORDER BY sold_count DESC, product_url ASC) AS rank
        FROM products WHERE rating > 0) x
  WHERE rank <= 200),
m AS (SELECT median(demand) AS md, median(rating) AS mr FROM t)
SELECT product_url, demand, rating,
       CASE WHEN demand >= md AND rating >= mr THEN 'Winning Formula'
            WHEN demand < md AND rating >= mr THEN 'Hidden Gem'
            WHEN demand >= md AND rating < mr THEN 'Volume Only' ELSE 'Avoid' END AS quadrant
FROM t, m
