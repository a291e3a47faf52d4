WITH b AS (
  SELECT *, CASE WHEN price < 5000 THEN 1 WHEN price < 15000 THEN 2 WHEN price < 30000 THEN 3
                 WHEN price < 75000 THEN 4 WHEN price < 150000 THEN 5 ELSE 6 END AS band_order
  FROM products)
SELECT CASE band_order WHEN 1 THEN '< 5K' WHEN 2 THEN '5K-15K' WHEN 3 THEN '15K-30K'
            WHEN 4 THEN '30K-75K' WHEN 5 THEN '75K-150K' ELSE '150K+' END AS price_range,
       CAST(sum(sold_count) AS BIGINT) AS units, count(*) AS listings, min(price) AS min_price,
       CAST(band_order AS INTEGER) AS band_order
FROM b GROUP BY band_order
