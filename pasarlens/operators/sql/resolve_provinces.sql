WITH locs AS (SELECT DISTINCT shop_location FROM raw_listings),
c AS (SELECT shop_location,
             nullif(trim(shop_location, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)
                         || chr(133) || chr(8199) || chr(8239) || chr(12288)), '') AS shop_city
      FROM locs),
best AS (SELECT city, arg_min(province, (priority, place_id)) AS province FROM gazetteer GROUP BY city),
folded AS (SELECT lower(city) AS city, arg_min(province, (priority, place_id)) AS province
           FROM gazetteer GROUP BY lower(city))
SELECT c.shop_location, c.shop_city,
       coalesce(b1.province,
                CASE WHEN regexp_matches(c.shop_city, '^Kab\.\s*') THEN b2.province END,
                f.province) AS shop_province
FROM c
LEFT JOIN best b1 ON b1.city = c.shop_city
LEFT JOIN best b2 ON b2.city = regexp_replace(c.shop_city, '^Kab\.\s*', '')
LEFT JOIN folded f ON f.city = lower(c.shop_city)
