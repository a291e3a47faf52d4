WITH w AS (SELECT product_url, CAST(date_trunc('week', observed_at) AS DATE) AS week_start,
                  arg_max(sold_count, observed_at) AS units
           FROM listing_observations GROUP BY 1, 2),
l AS (SELECT *, lag(week_start) OVER (PARTITION BY product_url ORDER BY week_start) AS prev_week_start,
             lag(units) OVER (PARTITION BY product_url ORDER BY week_start) AS prev_units FROM w)
SELECT product_url, week_start, units, prev_week_start, prev_units, units - prev_units AS change,
       CASE WHEN prev_units <> 0 THEN (units - prev_units) / prev_units END AS growth
FROM l
