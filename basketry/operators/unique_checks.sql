SELECT product_id, count(*) AS count FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
