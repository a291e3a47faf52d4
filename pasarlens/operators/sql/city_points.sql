WITH best AS (
  SELECT city, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY priority, place_id) AS r FROM gazetteer) g
  WHERE r = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT p.shop_city AS city, count(*) AS listings, CAST(sum(p.sold_count) AS BIGINT) AS units,
       b.latitude, b.longitude
FROM products p JOIN best b ON p.shop_city = b.city
GROUP BY p.shop_city, b.latitude, b.longitude
