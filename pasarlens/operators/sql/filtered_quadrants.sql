-- Quadrants of the best-selling rated listings among those the dashboard's filters keep.
WITH places AS (SELECT city FROM gazetteer WHERE province IN ('Batavia Raya', 'Brang Wetan', 'Medanjaya')
                UNION SELECT p FROM (VALUES ('Batavia Raya'), ('Brang Wetan'), ('Medanjaya')) v(p)
                WHERE p NOT IN (SELECT province FROM gazetteer WHERE province IS NOT NULL)),
top AS (
  SELECT product_url, rating, CASE WHEN ROUND(sold_count / 30.0, 1) = 0 THEN sold_count / 30.0
                                   ELSE ROUND(sold_count / 30.0, 1) END::DOUBLE AS demand
  FROM products WHERE rating > 0 AND subcategory IN ('chocolate', 'candy') AND shop_location IN (SELECT city FROM places)
  ORDER BY sold_count DESC, product_url NULLS FIRST LIMIT 200),
cuts AS (SELECT MEDIAN(demand) AS d, MEDIAN(rating) AS r FROM top)
SELECT product_url, demand, rating,
       CASE WHEN demand >= d AND rating >= r THEN 'Winning Formula' WHEN rating >= r THEN 'Hidden Gem'
            WHEN demand >= d THEN 'Volume Only' ELSE 'Avoid' END AS quadrant
FROM top, cuts
