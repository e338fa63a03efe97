WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
)
SELECT i.family AS impulse_category, count(DISTINCT i.receipt_id) AS receipts_with_impulse,
       (SELECT count(DISTINCT receipt_id) FROM el WHERE size_class = 'LARGE') AS total_anchor_receipts,
       (CASE WHEN ((SELECT count(DISTINCT receipt_id) FROM el WHERE size_class = 'LARGE')) > 0 THEN ((CAST(2000 AS HUGEINT) * (count(DISTINCT i.receipt_id)) + ((SELECT count(DISTINCT receipt_id) FROM el WHERE size_class = 'LARGE'))) // (2 * CAST(((SELECT count(DISTINCT receipt_id) FROM el WHERE size_class = 'LARGE')) AS HUGEINT))) / 10.0 END) AS attach_rate_pct
FROM el i WHERE i.family IN ('DECOR', 'KITCHENWARE', 'LAMPS')
  AND i.receipt_id IN (SELECT receipt_id FROM el WHERE size_class = 'LARGE')
GROUP BY i.family
