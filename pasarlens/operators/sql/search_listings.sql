SELECT * FROM products
WHERE contains(lower(product_name), 'keju')
  AND CAST(timestamp AS DATE) BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
