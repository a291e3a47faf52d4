WITH l AS (
  SELECT subcategory, 'flavor' AS attribute, flavor AS value, sold_count FROM products
  UNION ALL SELECT subcategory, 'weight', weight, sold_count FROM products
  UNION ALL SELECT subcategory, 'variant', variant, sold_count FROM products),
g AS (SELECT subcategory, attribute, value, CAST(sum(sold_count) AS BIGINT) AS units FROM l
      WHERE value IS NOT NULL AND trim(value) <> '' GROUP BY subcategory, attribute, value)
SELECT subcategory, attribute, value, units FROM (
  SELECT *, max(units) OVER (PARTITION BY subcategory, attribute) AS best FROM g) t
WHERE units = best
