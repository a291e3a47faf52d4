SELECT product_url, sold_count / 30.0 AS demand,
       CASE WHEN rating = 0 THEN NULL
            WHEN sold_count / 30.0 >= 10 AND rating >= 4.5 THEN 'Winning Formula'
            WHEN sold_count / 30.0 < 10 AND rating >= 4.5 THEN 'Hidden Gem'
            WHEN sold_count / 30.0 >= 10 THEN 'Volume Only' ELSE 'Avoid' END AS rating_quadrant,
       CASE WHEN sold_count / 30.0 >= 10 AND price >= 50000 THEN 'High Value'
            WHEN sold_count / 30.0 >= 10 THEN 'Budget Volume'
            WHEN price >= 50000 THEN 'Expensive Niche' ELSE 'Avoid' END AS price_quadrant
FROM products
