WITH titles AS (SELECT DISTINCT product_name FROM raw_listings WHERE product_name IS NOT NULL),
terms AS (SELECT term, priority, term_id FROM spec_terms WHERE kind = 'flavor')
SELECT t.product_name,
       replace(arg_min(s.term, (s.priority, s.term_id)), ' ', '_') AS flavor
FROM titles t LEFT JOIN terms s ON contains(lower(t.product_name), s.term)
GROUP BY t.product_name
