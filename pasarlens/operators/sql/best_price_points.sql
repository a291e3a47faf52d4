WITH b AS (
  SELECT subcategory, sold_count,
         CASE WHEN price < 5000 THEN '< 5K' WHEN price < 15000 THEN '5K-15K' WHEN price < 30000 THEN '15K-30K'
              WHEN price < 75000 THEN '30K-75K' WHEN price < 150000 THEN '75K-150K' ELSE '150K+' END AS price_range
  FROM products)
SELECT subcategory, price_range, CAST(sum(sold_count) AS BIGINT) AS units, count(*) AS listings,
       CAST(rank() OVER (PARTITION BY subcategory ORDER BY sum(sold_count) DESC) AS INTEGER) AS rank
FROM b GROUP BY subcategory, price_range
