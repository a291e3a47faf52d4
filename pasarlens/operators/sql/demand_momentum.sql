WITH o AS (SELECT CAST(date_trunc('week', observed_at) AS DATE) AS week_start, product_url,
                  arg_max(sold_count, observed_at) AS sold_count, arg_max(subcategory, observed_at) AS subcategory
           FROM listing_observations GROUP BY 1, 2),
w AS (SELECT subcategory, week_start, CAST(sum(sold_count) AS BIGINT) AS units FROM o GROUP BY 1, 2),
l AS (SELECT *, lag(units) OVER (PARTITION BY subcategory ORDER BY week_start) AS prev_units FROM w),
g AS (SELECT *, CASE WHEN prev_units <> 0 THEN (units - prev_units) / prev_units END AS growth FROM l)
SELECT subcategory, week_start, units, prev_units, growth,
       CASE WHEN growth IS NULL THEN NULL WHEN growth > 0.05 THEN 'accelerating'
            WHEN growth < -0.05 THEN 'declining' ELSE 'stable' END AS momentum
FROM g
