WITH l AS (
  SELECT subcategory, 'price' AS attribute, CAST(price AS DOUBLE) AS x, CAST(sold_count AS DOUBLE) AS y FROM products
  UNION ALL SELECT subcategory, 'rating', rating, sold_count FROM products
  UNION ALL SELECT subcategory, 'review_count', review_count, sold_count FROM products)
SELECT subcategory, attribute, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) <> 0 AND stddev_samp(y) <> 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM l GROUP BY subcategory, attribute
