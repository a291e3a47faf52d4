WITH r AS (SELECT DISTINCT source_file, file_pos, _keyword, shop_location FROM raw_listings),
k AS (SELECT keyword, min(subcategory) AS subcategory FROM search_keywords GROUP BY keyword),
s AS (SELECT coalesce(k.subcategory, 'snacks') AS value, count(*) AS records
      FROM r LEFT JOIN k ON r._keyword = k.keyword GROUP BY 1),
l AS (SELECT shop_location AS value, count(*) AS records FROM r
      WHERE shop_location IS NOT NULL AND trim(shop_location) <> '' GROUP BY 1)
SELECT 'subcategory' AS kind, value, records,
       CAST(row_number() OVER (ORDER BY records DESC, value) AS INTEGER) AS rank FROM s
UNION ALL
SELECT * FROM (SELECT 'location' AS kind, value, records,
       CAST(row_number() OVER (ORDER BY records DESC, value) AS INTEGER) AS rank FROM l) t WHERE rank <= 10
