WITH o AS (SELECT CAST(observed_at AS DATE) AS day, product_url,
                  arg_max(sold_count, observed_at) AS sold_count, arg_max(subcategory, observed_at) AS subcategory
           FROM listing_observations GROUP BY 1, 2),
d AS (SELECT subcategory, day, CAST(sum(sold_count) AS BIGINT) AS units FROM o GROUP BY 1, 2),
t AS (SELECT *, avg(units) OVER (PARTITION BY subcategory ORDER BY day
                RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING) AS trend FROM d),
e AS (SELECT *, avg(units - trend) OVER (PARTITION BY subcategory, dayofweek(day)) AS weekday_effect FROM t)
SELECT subcategory, day, units, trend, weekday_effect, units - trend - weekday_effect AS remainder FROM e
