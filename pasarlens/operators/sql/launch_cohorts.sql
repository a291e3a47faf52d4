WITH o AS (SELECT DISTINCT product_url, observed_at, subcategory, sold_count,
                  CAST(date_trunc('month', observed_at) AS DATE) AS month FROM listing_observations),
l AS (SELECT product_url, arg_min(subcategory, observed_at) AS subcategory, min(month) AS launch_month FROM o GROUP BY 1),
m AS (SELECT product_url, month, arg_max_null(sold_count, observed_at) AS units FROM o GROUP BY 1, 2),
cohorts AS (SELECT subcategory, launch_month, count(*) AS launched FROM l
            WHERE launch_month > (SELECT min(month) FROM o) GROUP BY 1, 2),
ages AS (SELECT c.*, unnest(range(0, date_diff('month', launch_month, (SELECT max(month) FROM o)) + 1)) AS age FROM cohorts c),
seen AS (SELECT l.subcategory, l.launch_month, date_diff('month', l.launch_month, m.month) AS age, count(*) AS observed,
                count(*) FILTER (m.units > 0) AS selling, median(m.units) AS median_units
         FROM m JOIN l ON m.product_url IS NOT DISTINCT FROM l.product_url GROUP BY 1, 2, 3)
SELECT a.subcategory, a.launch_month, CAST(a.age AS INTEGER) AS age, a.launched, coalesce(s.observed, 0) AS observed,
       coalesce(s.selling, 0) AS selling, CAST(s.median_units AS DOUBLE) AS median_units
FROM ages a LEFT JOIN seen s ON a.subcategory IS NOT DISTINCT FROM s.subcategory AND a.launch_month = s.launch_month AND a.age = s.age
