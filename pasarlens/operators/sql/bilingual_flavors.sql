-- Each flavor's names, the reported one first.
WITH named(names) AS (VALUES
    (['cokelat', 'coklat', 'chocolate']), (['stroberi', 'strawberry']), (['vanila', 'vanilla']), (['keju', 'cheese']),
    (['mangga', 'mango']), (['jeruk', 'orange']), (['anggur', 'grape']), (['pisang', 'banana']), (['susu', 'milk']),
    (['madu', 'honey']), (['pedas', 'spicy']), (['rumput laut', 'seaweed']), (['ayam', 'chicken']), (['sapi', 'beef'])),
known AS (SELECT names[1] AS flavor, unnest(names) AS name FROM named),
used AS (
    SELECT coalesce(k.flavor, t.term) AS flavor, min(t.priority) AS priority
    FROM spec_terms t LEFT JOIN known k ON k.name = t.term WHERE t.kind = 'flavor' AND t.term IS NOT NULL GROUP BY ALL),
every AS (SELECT u.flavor, u.priority, coalesce(k.name, u.flavor) AS name FROM used u LEFT JOIN known k USING (flavor)),
titles AS (SELECT DISTINCT product_name FROM products WHERE product_name IS NOT NULL),
chosen AS (
    SELECT t.product_name, arg_min(e.flavor, (e.priority, e.flavor)) AS flavor
    FROM titles t JOIN every e ON contains(lower(t.product_name), e.name) GROUP BY 1)
SELECT p.subcategory, replace(c.flavor, ' ', '_') AS flavor, count(*) AS listings, CAST(sum(p.sold_count) AS BIGINT) AS units
FROM products p JOIN chosen c USING (product_name) GROUP BY 1, 2
