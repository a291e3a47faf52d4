WITH b AS (
  SELECT *, CASE WHEN price < 5000 THEN '< 5K' WHEN price < 15000 THEN '5K-15K' WHEN price < 30000 THEN '15K-30K'
              WHEN price < 75000 THEN '30K-75K' WHEN price < 150000 THEN '75K-150K' ELSE '150K+' END AS price_range
  FROM products),
g AS (SELECT subcategory, flavor, weight, variant, price_range, CAST(sum(sold_count) AS BIGINT) AS units,
             count(*) AS listings, sum(sold_count) / count(DISTINCT shop_name) AS units_per_shop
      FROM b GROUP BY subcategory, flavor, weight, variant, price_range
      HAVING count(*) >= 3 AND count(DISTINCT shop_name) > 0)
SELECT subcategory, flavor, weight, variant, price_range, units, listings, units_per_shop FROM (
  SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY units_per_shop DESC, units DESC,
         flavor ASC NULLS FIRST, weight ASC NULLS FIRST, variant ASC NULLS FIRST, price_range ASC) AS r FROM g) t
WHERE r = 1
