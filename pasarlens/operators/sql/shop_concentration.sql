WITH s AS (SELECT subcategory, shop_name, sum(sold_count) AS su FROM products
           WHERE shop_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY su DESC, shop_name) AS rk FROM s)
SELECT subcategory, count(*) AS shops, CAST(sum(su) AS BIGINT) AS units,
       max(CASE WHEN rk = 1 THEN shop_name END) AS top_shop,
       CASE WHEN sum(su) <> 0 THEN max(su) / sum(su) END AS top_shop_share,
       CASE WHEN sum(su) <> 0 THEN sum(CASE WHEN rk <= 5 THEN su ELSE 0 END) / sum(su) END AS top5_share,
       CASE WHEN sum(su) <> 0 THEN sum(su * su) / (sum(su) * sum(su)) END AS hhi
FROM r GROUP BY subcategory
