WITH r AS (
  SELECT product_url, list_filter([
    CASE WHEN price IS NULL OR sold_count IS NULL OR subcategory IS NULL OR trim(subcategory) = ''
              OR shop_location IS NULL OR trim(shop_location) = '' THEN 'nulls' END,
    CASE WHEN price <= 0 OR rating IS NULL OR rating < 0 OR rating > 5 OR sold_count < 0 THEN 'ranges' END,
    CASE WHEN shop_province IS NULL OR trim(shop_province) = '' THEN 'geography' END,
    CASE WHEN category IS NULL OR trim(category) = '' THEN 'category' END], lambda x: x IS NOT NULL) AS reasons
  FROM products)
SELECT product_url, reasons FROM r WHERE len(reasons) > 0
