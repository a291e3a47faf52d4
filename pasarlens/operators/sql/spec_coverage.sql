WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE trim(coalesce(flavor, '')) <> '') AS f,
         count(*) FILTER (WHERE trim(coalesce(weight, '')) <> '') AS w,
         count(*) FILTER (WHERE trim(coalesce(variant, '')) <> '') AS v
  FROM products)
SELECT field, filled, total, CAST(CASE WHEN total = 0 THEN 0 ELSE floor(100 * filled / total) END AS INTEGER) AS pct
FROM (SELECT 'flavor' AS field, f AS filled, total FROM c
      UNION ALL SELECT 'weight', w, total FROM c
      UNION ALL SELECT 'variant', v, total FROM c) t
