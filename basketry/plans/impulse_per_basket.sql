WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
)
SELECT b.date, count(*) AS anchor_receipts, CAST(coalesce(sum(coalesce(i.n, 0)), 0) AS BIGINT) AS total_impulse_items,
       (CASE WHEN (count(*)) > 0 THEN ((CAST(200 AS HUGEINT) * (coalesce(sum(coalesce(i.n, 0)), 0)) + (count(*))) // (2 * CAST((count(*)) AS HUGEINT))) / 100.0 END) AS avg_impulse_per_basket
FROM (SELECT DISTINCT date, receipt_id FROM el WHERE size_class = 'LARGE') b
LEFT JOIN (SELECT date, receipt_id, count(*) AS n FROM el WHERE family IN ('DECOR', 'KITCHENWARE', 'LAMPS') GROUP BY 1, 2) i
  ON b.date = i.date AND b.receipt_id = i.receipt_id
GROUP BY b.date
