WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
anc AS (SELECT receipt_id, min(ts) AS anchor_ts FROM el WHERE is_anchor GROUP BY receipt_id)
SELECT e.receipt_id, e.product_id, e.family, e.qty, e.ts, a.anchor_ts,
       ((epoch_us(e.ts) // 1000000) - (epoch_us(a.anchor_ts) // 1000000)) / 60.0 AS after_anchor_min
FROM el e JOIN anc a ON e.receipt_id = a.receipt_id
WHERE e.is_addon AND e.ts IS NOT NULL AND a.anchor_ts IS NOT NULL
  AND (epoch_us(e.ts) // 1000000) - (epoch_us(a.anchor_ts) // 1000000) BETWEEN 0 AND 7200
