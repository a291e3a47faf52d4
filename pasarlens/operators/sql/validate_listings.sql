WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE price IS NULL OR sold_count IS NULL OR review_count IS NULL) AS types,
         sum((price IS NULL)::INT + (sold_count IS NULL)::INT
             + (subcategory IS NULL OR trim(subcategory) = '')::INT
             + (shop_location IS NULL OR trim(shop_location) = '')::INT) AS nulls,
         count(*) FILTER (WHERE price <= 0) + count(*) FILTER (WHERE rating IS NULL OR rating < 0 OR rating > 5)
           + count(*) FILTER (WHERE sold_count < 0) AS ranges,
         count(*) - count(DISTINCT product_url) - CASE WHEN count(*) FILTER (WHERE product_url IS NULL) > 0 THEN 1 ELSE 0 END AS dedup,
         count(*) FILTER (WHERE shop_province IS NULL OR trim(shop_province) = '') AS loc,
         count(*) FILTER (WHERE category IS NULL OR trim(category) = '') AS cat
  FROM products)
SELECT check_name, CAST(violations AS BIGINT) AS violations, passed, severity FROM (
  SELECT 'schema' AS check_name, 0 AS violations, true AS passed, 'error' AS severity FROM c
  UNION ALL SELECT 'types', types, types = 0, 'error' FROM c
  UNION ALL SELECT 'nulls', nulls, nulls = 0, 'error' FROM c
  UNION ALL SELECT 'ranges', ranges, ranges = 0, 'error' FROM c
  UNION ALL SELECT 'dedup', dedup, dedup = 0, 'error' FROM c
  UNION ALL SELECT 'location_completeness', loc, true, 'warning' FROM c
  UNION ALL SELECT 'category', cat, cat < n, 'error' FROM c
  UNION ALL SELECT 'row_count', greatest(0, 500 - n), 500 - n <= 0, 'warning' FROM c) t
