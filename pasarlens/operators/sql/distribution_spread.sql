WITH r AS (
  SELECT lower(trim(regexp_replace(regexp_replace(regexp_replace(product_name, '\*\*[ \t\n\r\f]*', ''),
         '[ \t\n\r\f]*\[[\s\S]*?\][ \t\n\r\f]*', ''), '[ \t\n\r\f]+', ' '), ' ')) AS title_key,
         regexp_replace(shop_location, '^\s+|\s+$', '', 'g') AS city,
         CAST(date_trunc('week', observed_at) AS DATE) AS week_start
  FROM listing_observations),
k AS (SELECT * FROM r WHERE title_key IS NOT NULL AND city IS NOT NULL AND city <> ''),
f AS (SELECT title_key, city, min(week_start) AS fw FROM k GROUP BY 1, 2),
w AS (SELECT DISTINCT title_key, week_start FROM k),
n AS (SELECT w.title_key, w.week_start, count(f.city) AS new_cities
      FROM w LEFT JOIN f ON f.title_key = w.title_key AND f.fw = w.week_start GROUP BY 1, 2)
SELECT title_key, week_start, new_cities,
       CAST(sum(new_cities) OVER (PARTITION BY title_key ORDER BY week_start) AS BIGINT) AS total_cities
FROM n
