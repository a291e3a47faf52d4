WITH d AS (SELECT DISTINCT product_url, observed_at, price FROM listing_observations),
l AS (SELECT *, lag(price) OVER (PARTITION BY product_url ORDER BY observed_at) AS prev_price,
             lag(observed_at) OVER (PARTITION BY product_url ORDER BY observed_at) AS prev_observed_at FROM d)
SELECT product_url, prev_observed_at, observed_at, prev_price, price,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price END AS change_pct
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price
