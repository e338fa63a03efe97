WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
)
SELECT family, product_id, sku, price, CAST(sum(qty) AS BIGINT) AS total_qty_sold,
       count(DISTINCT receipt_id) AS times_purchased
FROM el WHERE family IN ('DECOR', 'KITCHENWARE', 'LAMPS') GROUP BY family, product_id, sku, price
ORDER BY total_qty_sold DESC NULLS LAST, product_id, price, sku NULLS LAST LIMIT 20
