SELECT *, price * sold_count AS estimated_revenue FROM products
