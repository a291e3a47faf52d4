-- Price changes between consecutive observations of a listing.
WITH once AS (SELECT DISTINCT product_url, observed_at, price FROM listing_observations),
steps AS (
  SELECT *, LAG(observed_at) OVER w AS previous_observed_at, LAG(price) OVER w AS previous_price
  FROM once WINDOW w AS (PARTITION BY product_url ORDER BY observed_at))
SELECT product_url, observed_at, previous_observed_at, previous_price, price, price - previous_price AS change,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price::DOUBLE END AS relative_change,
       CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction
FROM steps WHERE price <> previous_price
