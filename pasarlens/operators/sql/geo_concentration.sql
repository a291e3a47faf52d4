WITH k AS (
  SELECT lower(trim(regexp_replace(regexp_replace(regexp_replace(product_name, '\*\*[ \t\n\r\f]*', ''),
         '[ \t\n\r\f]*\[[\s\S]*?\][ \t\n\r\f]*', ''), '[ \t\n\r\f]+', ' '), ' ')) AS title_key,
         shop_city, sold_count
  FROM products),
c AS (SELECT title_key, shop_city, sum(sold_count) AS cu FROM k
      WHERE title_key IS NOT NULL AND shop_city IS NOT NULL GROUP BY title_key, shop_city)
SELECT title_key, count(*) AS city_count, CAST(sum(cu) AS BIGINT) AS units,
       CASE WHEN sum(cu) <> 0 THEN max(cu) / sum(cu) END AS top_city_share,
       CASE WHEN sum(cu) <> 0 THEN sum(cu * cu) / (sum(cu) * sum(cu)) END AS hhi
FROM c GROUP BY title_key
