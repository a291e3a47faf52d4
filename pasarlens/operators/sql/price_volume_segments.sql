WITH d AS (SELECT subcategory, price, sold_count, sold_count / 30.0 AS demand FROM products),
m AS (SELECT subcategory, median(demand) AS md, median(price) AS mp FROM d GROUP BY subcategory),
s AS (
  SELECT d.subcategory, d.price, d.sold_count,
         CASE WHEN demand >= md AND price >= mp THEN 'High Value'
              WHEN demand >= md THEN 'Budget Volume'
              WHEN price >= mp THEN 'Expensive Niche' ELSE 'Avoid' END AS segment
  FROM d JOIN m ON d.subcategory IS NOT DISTINCT FROM m.subcategory),
g AS (SELECT subcategory, segment, count(*) AS listings, CAST(sum(price * sold_count) AS BIGINT) AS revenue
      FROM s GROUP BY subcategory, segment)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY subcategory), 0) AS revenue_share FROM g
