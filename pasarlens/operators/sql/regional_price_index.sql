WITH s AS (SELECT subcategory, avg(price) AS sub_mean FROM products GROUP BY subcategory),
c AS (SELECT subcategory, shop_city AS city, count(*) AS listings, avg(price) AS mean_price
      FROM products WHERE shop_city IS NOT NULL GROUP BY subcategory, shop_city),
z AS (SELECT subcategory, avg(mean_price) AS cm, stddev_samp(mean_price) AS cs, count(*) AS n FROM c GROUP BY subcategory)
SELECT c.subcategory, c.city, c.listings, c.mean_price, c.mean_price / s.sub_mean AS price_ratio,
       CASE WHEN z.n >= 2 AND z.cs <> 0 THEN (c.mean_price - z.cm) / z.cs END AS z_score
FROM c JOIN s ON c.subcategory = s.subcategory JOIN z ON c.subcategory = z.subcategory
