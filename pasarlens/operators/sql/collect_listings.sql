WITH names AS (SELECT city AS n FROM gazetteer UNION SELECT province FROM gazetteer),
tokens AS (SELECT DISTINCT regexp_replace(lower(n), '^kab\. ', '') AS tok FROM names WHERE n IS NOT NULL),
k AS (SELECT keyword, min(subcategory) AS subcategory FROM search_keywords GROUP BY keyword),
flat AS (
  SELECT collected_at, keyword, position,
         coalesce(product_name, '') AS product_name, coalesce(category, '') AS category,
         CASE WHEN price IS NULL OR price = '' THEN 0 WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price,
         coalesce(price_text, '') AS price_text, coalesce(price_original, '') AS price_original,
         coalesce(discount_percentage, '') AS discount_percentage,
         CASE WHEN rating IS NULL OR rating = '' THEN 0.0
              WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(rating AS DOUBLE) END AS rating,
         CASE WHEN sold_count IS NULL OR sold_count = '' THEN 0 WHEN regexp_full_match(sold_count, '[+-]?[0-9]+') THEN TRY_CAST(sold_count AS BIGINT) END AS sold_count,
         CASE WHEN review_count IS NULL OR review_count = '' THEN 0 WHEN regexp_full_match(review_count, '[+-]?[0-9]+') THEN TRY_CAST(review_count AS BIGINT) END AS review_count,
         coalesce(shop.name, '') AS shop_name, coalesce(shop.city, '') AS shop_location,
         coalesce(shop.shop_type, '') AS shop_type, coalesce(url, '') AS product_url,
         coalesce(weight, '') AS weight, coalesce(weight_unit, '') AS weight_unit,
         CASE WHEN total_stock IS NULL OR total_stock = '' THEN 0 WHEN regexp_full_match(total_stock, '[+-]?[0-9]+') THEN TRY_CAST(total_stock AS BIGINT) END AS total_stock
  FROM search_results),
ok AS (SELECT * FROM flat
       WHERE price IS NOT NULL AND rating IS NOT NULL AND sold_count IS NOT NULL AND review_count IS NOT NULL
         AND total_stock IS NOT NULL AND shop_location <> ''
         AND EXISTS (SELECT 1 FROM tokens WHERE tok <> '' AND contains(lower(shop_location), tok))),
ranked AS (SELECT ok.*, coalesce(k.subcategory, 'snacks') AS subcategory,
                  row_number() OVER (PARTITION BY nullif(product_url, '') ORDER BY collected_at, position, ok.keyword) AS rn
           FROM ok LEFT JOIN k ON ok.keyword = k.keyword)
SELECT strftime(collected_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, product_name, category, subcategory, price,
       price_text, price_original, discount_percentage, rating, sold_count, review_count, shop_name, shop_location,
       shop_type, product_url, weight, weight_unit, total_stock, keyword AS _keyword, 'search_api' AS _source
FROM ranked WHERE rn = 1
