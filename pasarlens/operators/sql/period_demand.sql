WITH g AS (SELECT unnest(['day', 'week', 'month']) AS grain),
o AS (SELECT g.grain, CAST(date_trunc(g.grain, observed_at) AS DATE) AS period_start, product_url,
             arg_max(sold_count, observed_at) AS sold_count, arg_max(subcategory, observed_at) AS subcategory
      FROM listing_observations, g GROUP BY 1, 2, 3)
SELECT grain, period_start, subcategory, CAST(sum(sold_count) AS BIGINT) AS units, count(*) AS listings
FROM o GROUP BY grain, period_start, subcategory
