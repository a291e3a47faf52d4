WITH g AS (SELECT shop_city AS city, CAST(sum(sold_count) AS BIGINT) AS units, count(DISTINCT shop_name) AS shops
           FROM products WHERE shop_city IS NOT NULL GROUP BY shop_city),
m AS (SELECT median(units) AS mu, median(shops) AS ms FROM g),
k AS (SELECT g.*, CASE WHEN shops <> 0 THEN units / shops END AS units_per_shop
      FROM g, m WHERE units >= mu AND shops <= ms)
SELECT city, units, shops, units_per_shop,
       CAST(row_number() OVER (ORDER BY units_per_shop DESC NULLS LAST, city ASC) AS INTEGER) AS rank
FROM k
