SELECT subcategory, CAST(sum(sold_count) AS BIGINT) AS units, count(*) AS listings,
       CAST(row_number() OVER (ORDER BY sum(sold_count) DESC, subcategory ASC NULLS LAST) AS INTEGER) AS rank
FROM products GROUP BY subcategory
