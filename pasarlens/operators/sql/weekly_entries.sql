WITH f AS (SELECT product_url, min(observed_at) AS first_at, arg_min(subcategory, observed_at) AS subcategory
           FROM listing_observations GROUP BY product_url)
SELECT CAST(date_trunc('week', first_at) AS DATE) AS week_start, subcategory, count(*) AS new_listings
FROM f GROUP BY 1, 2
