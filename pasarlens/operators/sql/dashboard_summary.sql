WITH b AS (
  SELECT *, CASE WHEN price < 5000 THEN 1 WHEN price < 15000 THEN 2 WHEN price < 30000 THEN 3
                 WHEN price < 75000 THEN 4 WHEN price < 150000 THEN 5 ELSE 6 END AS band_order
  FROM products),
sub AS (SELECT subcategory, sum(sold_count) AS u FROM b GROUP BY subcategory
        ORDER BY u DESC, subcategory ASC LIMIT 1),
band AS (SELECT band_order, sum(sold_count) AS u FROM b GROUP BY band_order
         ORDER BY u DESC, band_order ASC LIMIT 1),
c AS (SELECT count(*) AS n, count(DISTINCT shop_name) AS s, count(DISTINCT shop_location) AS l FROM b)
SELECT c.n AS total_products, c.s AS total_shops, c.l AS total_locations,
       coalesce((SELECT subcategory FROM sub), '-') AS top_subcategory,
       CAST(coalesce((SELECT u FROM sub), 0) AS BIGINT) AS top_subcategory_units,
       coalesce((SELECT CASE band_order WHEN 1 THEN '< 5K' WHEN 2 THEN '5K-15K' WHEN 3 THEN '15K-30K'
                 WHEN 4 THEN '30K-75K' WHEN 5 THEN '75K-150K' ELSE '150K+' END FROM band), '-') AS top_price_range,
       CAST(coalesce((SELECT u FROM band), 0) AS BIGINT) AS top_price_range_units,
       CASE WHEN c.n < 30 THEN 'insufficient' WHEN c.n < 50 THEN 'limited' ELSE 'good' END AS sample_status
FROM c
