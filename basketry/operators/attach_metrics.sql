WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
anc AS (SELECT receipt_id, min(ts) AS anchor_ts FROM el WHERE is_anchor GROUP BY receipt_id),
hit AS (
  SELECT DISTINCT e.receipt_id FROM el e JOIN anc a ON e.receipt_id = a.receipt_id
  WHERE e.is_addon AND e.ts IS NOT NULL AND a.anchor_ts IS NOT NULL
    AND (epoch_us(e.ts) // 1000000) - (epoch_us(a.anchor_ts) // 1000000) BETWEEN 0 AND 7200
),
ab AS (
  SELECT DISTINCT e.receipt_id, e.store_id, e.date, e.loyalty_id,
         CASE WHEN h.receipt_id IS NULL THEN 0 ELSE 1 END AS attached
  FROM el e LEFT JOIN hit h ON e.receipt_id = h.receipt_id
  WHERE e.is_anchor
),
am AS (
  SELECT family AS anchor_family, date, count(*) AS anchor_receipts,
         CAST(sum(attached) AS BIGINT) AS attached_receipts,
         sum(attached) / count(*) AS attach_rate
  FROM (SELECT DISTINCT ab.receipt_id, f.family, ab.date, ab.loyalty_id, ab.attached
        FROM ab JOIN (SELECT DISTINCT receipt_id, family FROM el WHERE is_anchor) f
        ON ab.receipt_id = f.receipt_id) pairs
  GROUP BY family, date
)
SELECT * FROM am
