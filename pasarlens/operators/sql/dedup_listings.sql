SELECT source_file, file_pos, timestamp, product_name, category, subcategory, price, price_text, price_original,
       discount_percentage, rating, sold_count, review_count, shop_name, shop_location, shop_type, product_url,
       weight, weight_unit, total_stock, _keyword, _source
FROM (SELECT *, row_number() OVER (PARTITION BY nullif(product_url, '') ORDER BY source_file, file_pos) AS r
      FROM raw_listings) t
WHERE r = 1
