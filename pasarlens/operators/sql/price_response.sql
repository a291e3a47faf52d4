WITH o AS (SELECT DISTINCT product_url, observed_at, subcategory, price, sold_count FROM listing_observations),
due AS (SELECT *, observed_at + INTERVAL 30 DAYS AS due_at FROM o WHERE price > 0 AND sold_count > 0),
pairs AS (SELECT d.product_url, d.subcategory, d.price, d.sold_count, l.price AS later_price, l.sold_count AS later_sold
          FROM due d ASOF JOIN o l ON d.product_url = l.product_url AND d.due_at <= l.observed_at)
SELECT subcategory, CASE WHEN later_price < price THEN 'cut' WHEN later_price > price THEN 'rise' ELSE 'same' END AS direction,
       count(*) AS pairs, count(DISTINCT product_url) AS listings, median((later_price - price) / price) AS median_price_change,
       median((later_sold - sold_count) / sold_count) AS median_units_change
FROM pairs GROUP BY 1, 2
