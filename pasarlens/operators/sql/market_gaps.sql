WITH g AS (SELECT subcategory, flavor, CAST(sum(sold_count) AS BIGINT) AS units, count(DISTINCT shop_name) AS shops
           FROM products WHERE flavor IS NOT NULL AND trim(flavor) <> '' GROUP BY subcategory, flavor),
m AS (SELECT subcategory, median(units) AS mu, median(shops) AS ms FROM g GROUP BY subcategory),
k AS (SELECT g.*, CASE WHEN shops <> 0 THEN units / shops END AS units_per_shop
      FROM g JOIN m ON g.subcategory IS NOT DISTINCT FROM m.subcategory WHERE units >= mu AND shops <= ms)
SELECT subcategory, flavor, units, shops, units_per_shop,
       CAST(row_number() OVER (PARTITION BY subcategory ORDER BY units_per_shop DESC NULLS LAST, flavor ASC) AS INTEGER) AS rank
FROM k
