WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
inst AS (SELECT DISTINCT receipt_id, ts FROM el WHERE size_class = 'LARGE' AND ts IS NOT NULL),
cnt AS (SELECT CAST(hour(ts) AS INTEGER) AS h, count(*) AS anchor_count FROM inst GROUP BY 1),
imp AS (
  SELECT CAST(hour(a.ts) AS INTEGER) AS h, i.family, count(DISTINCT a.receipt_id) AS impulse_receipts
  FROM inst a JOIN el i ON a.receipt_id = i.receipt_id AND i.family IN ('DECOR', 'KITCHENWARE', 'LAMPS')
  GROUP BY 1, 2
)
SELECT imp.h AS hour_of_day, imp.family, imp.impulse_receipts, cnt.anchor_count,
       (CASE WHEN (cnt.anchor_count) > 0 THEN ((CAST(2000 AS HUGEINT) * (imp.impulse_receipts) + (cnt.anchor_count)) // (2 * CAST((cnt.anchor_count) AS HUGEINT))) / 10.0 END) AS attach_rate_pct
FROM imp JOIN cnt ON imp.h = cnt.h
