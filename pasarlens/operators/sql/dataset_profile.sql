WITH top3 AS (SELECT product_name, sold_count, product_url FROM products
              ORDER BY sold_count DESC, product_url ASC LIMIT 3)
SELECT count(*) AS row_count,
       list_sort(list(DISTINCT subcategory) FILTER (WHERE subcategory IS NOT NULL)) AS subcategories,
       count(DISTINCT shop_location) AS location_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price,
       (SELECT list(product_name ORDER BY sold_count DESC, product_url ASC) FROM top3) AS top_titles,
       ['timestamp', 'shop_location', 'shop_city', 'shop_province', 'product_name', 'category', 'subcategory',
        'price', 'rating', 'sold_count', 'review_count', 'shop_name', 'shop_rating', 'product_url', 'flavor',
        'weight', 'variant', 'price_bucket', 'rating_category'] AS columns
FROM products
