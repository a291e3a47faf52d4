WITH k AS (SELECT keyword, min(subcategory) AS subcategory FROM search_keywords GROUP BY keyword),
firsts AS (
  SELECT * FROM (SELECT r.*, coalesce(k.subcategory, 'snacks') AS sub,
                        row_number() OVER (PARTITION BY nullif(r.product_url, '') ORDER BY r.source_file, r.file_pos) AS rn
                 FROM raw_listings r LEFT JOIN k ON r._keyword = k.keyword) t
  WHERE rn = 1),
v AS (SELECT *, CASE WHEN ltrim(price) LIKE '"%' THEN json_extract_string(price, '$') END AS ps,
                CASE WHEN ltrim(sold_count) LIKE '"%' THEN json_extract_string(sold_count, '$') END AS ss
      FROM firsts),
kept AS (
  SELECT *, regexp_replace(ps, '[rRpP.,\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]',
                           '', 'g') AS digits
  FROM v
  WHERE price IS NOT NULL AND trim(price) <> 'null' AND sold_count IS NOT NULL AND trim(sold_count) <> 'null'
    AND NOT (ps IS NOT NULL AND regexp_full_match(ps, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
    AND NOT (ss IS NOT NULL AND regexp_full_match(ss, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))),
p AS (SELECT nullif(product_url, '') AS product_url, sub AS subcategory,
             CAST(CASE WHEN ps IS NOT NULL THEN CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+')
                                                     THEN coalesce(TRY_CAST(digits AS BIGINT), 0) ELSE 0 END
                       ELSE coalesce(TRY_CAST(trunc(TRY_CAST(price AS DECIMAL(38, 9))) AS BIGINT), 0) END AS BIGINT) AS price
      FROM kept),
m AS (SELECT subcategory, median(price) AS median_price FROM p GROUP BY subcategory)
SELECT p.product_url, p.subcategory, p.price, CAST(m.median_price AS DOUBLE) AS median_price,
       CASE WHEN m.median_price = 0 THEN 'mid' WHEN p.price < 0.6 * m.median_price THEN 'cheap'
            WHEN p.price > 1.5 * m.median_price THEN 'expensive' ELSE 'mid' END AS price_bucket
FROM p JOIN m ON p.subcategory = m.subcategory
