WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
                   || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                   || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                   || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
d AS (SELECT DISTINCT source_file, file_pos, nullif(product_url, '') AS product_url, price, sold_count FROM raw_listings),
v AS (SELECT *, CASE WHEN ltrim(price) LIKE '"%' THEN json_extract_string(price, '$') END AS ps,
             CASE WHEN ltrim(sold_count) LIKE '"%' THEN json_extract_string(sold_count, '$') END AS ss FROM d),
n AS (SELECT *, regexp_replace(ps, '[rRpP.,\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]',
                               '', 'g') AS digits,
             price IS NULL OR trim(price) = 'null' OR sold_count IS NULL OR trim(sold_count) = 'null'
             OR coalesce(trim(ps, w) = '', false) OR coalesce(trim(ss, w) = '', false) AS incomplete
      FROM v, ws),
j AS (SELECT *, CASE WHEN incomplete THEN 'incomplete'
                     WHEN CASE WHEN ps IS NOT NULL THEN CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+')
                                                             THEN coalesce(TRY_CAST(digits AS BIGINT), 0) ELSE 0 END
                               ELSE coalesce(TRY_CAST(trunc(TRY_CAST(price AS DECIMAL(38, 9))) AS BIGINT), 0) END > 0
                     THEN 'published' ELSE 'unpriced' END AS verdict FROM n),
f AS (SELECT *, first_value(source_file) OVER g AS first_source_file, first_value(file_pos) OVER g AS first_file_pos,
             first_value(verdict) OVER g AS first_verdict
      FROM j WINDOW g AS (PARTITION BY product_url ORDER BY source_file, file_pos))
SELECT source_file, file_pos, product_url,
       CASE WHEN source_file = first_source_file AND file_pos = first_file_pos THEN verdict
            WHEN first_verdict <> 'published' AND verdict = 'published' THEN 'hidden' ELSE 'repeat' END AS outcome,
       first_source_file, first_file_pos
FROM f
