WITH d AS (SELECT DISTINCT source_file, file_pos, price FROM raw_listings),
v AS (SELECT *, CASE WHEN ltrim(price) LIKE '"%' THEN json_extract_string(price, '$') END AS s FROM d),
c AS (SELECT *, regexp_replace(s, '[rRpP.,\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]',
                               '', 'g') AS digits FROM v)
SELECT source_file, file_pos, price AS price_raw,
       CAST(CASE WHEN price IS NULL OR trim(price) = 'null' THEN 0
                 WHEN s IS NOT NULL THEN CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+')
                                              THEN coalesce(TRY_CAST(digits AS BIGINT), 0) ELSE 0 END
                 ELSE coalesce(TRY_CAST(trunc(TRY_CAST(price AS DECIMAL(38, 9))) AS BIGINT), 0) END AS BIGINT) AS price
FROM c
