WITH d AS (SELECT product_url, CAST(observed_at AS DATE) AS day, arg_max(sold_count, observed_at) AS y
           FROM listing_observations GROUP BY 1, 2),
s AS (SELECT product_url, count(*) AS days,
             regr_slope(CAST(y AS DOUBLE), CAST(date_diff('day', DATE '2026-01-05', day) AS DOUBLE)) AS slope
      FROM d GROUP BY 1 HAVING count(*) >= 2),
u AS (SELECT product_url, 'up' AS direction, row_number() OVER (ORDER BY slope DESC, product_url) AS rank, slope, days FROM s),
w AS (SELECT product_url, 'down' AS direction, row_number() OVER (ORDER BY slope ASC, product_url) AS rank, slope, days FROM s)
SELECT product_url, direction, CAST(rank AS INTEGER) AS rank, slope, days FROM u WHERE rank <= 10
UNION ALL
SELECT product_url, direction, CAST(rank AS INTEGER) AS rank, slope, days FROM w WHERE rank <= 10
