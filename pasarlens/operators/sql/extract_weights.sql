WITH titles AS (SELECT DISTINCT product_name FROM raw_listings WHERE product_name IS NOT NULL),
m AS (
  SELECT product_name,
         regexp_extract(product_name, '(?i)([0-9]+(?:[.,][0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(kilogram|gram|liter|ltr|kg|gr|ml|g|l)(?:[^\pL\pN_]|$)', 1) AS num,
         lower(regexp_extract(product_name, '(?i)([0-9]+(?:[.,][0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(kilogram|gram|liter|ltr|kg|gr|ml|g|l)(?:[^\pL\pN_]|$)', 2)) AS unit
  FROM titles)
SELECT product_name,
       CASE WHEN num = '' THEN NULL
            ELSE replace(num, ',', '.') || CASE WHEN unit IN ('g', 'gr', 'gram') THEN 'g'
                                                WHEN unit IN ('kg', 'kilogram') THEN 'kg' ELSE 'ml' END END AS weight
FROM m
