SELECT shop_location, listings, units, CAST(rank AS INTEGER) AS rank FROM (
  SELECT shop_location, count(*) AS listings, CAST(sum(sold_count) AS BIGINT) AS units,
         row_number() OVER (ORDER BY count(*) DESC, shop_location ASC NULLS LAST) AS rank
  FROM products GROUP BY shop_location) t
WHERE rank <= 15
