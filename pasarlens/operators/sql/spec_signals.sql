SELECT subcategory, flavor, weight, CAST(sum(sold_count) AS BIGINT) AS units, count(*) AS listings,
       CAST(row_number() OVER (PARTITION BY subcategory ORDER BY sum(sold_count) DESC, flavor ASC,
                                weight ASC NULLS FIRST) AS INTEGER) AS rank
FROM products WHERE flavor IS NOT NULL AND flavor <> ''
GROUP BY subcategory, flavor, weight HAVING count(*) >= 3
