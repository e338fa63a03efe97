SELECT l.*, count(*) AS copies,
       CASE WHEN product_id IS NULL THEN 'missing_product' WHEN ts IS NULL THEN 'missing_ts'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reject_reason
FROM receipt_lines l GROUP BY ALL
