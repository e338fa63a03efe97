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
dly AS (SELECT date, count(DISTINCT receipt_id) AS total_receipts, sum(CAST(round((price) * 100) AS BIGINT) * qty) AS rev FROM el GROUP BY date),
anc2 AS (
  SELECT ab.date, count(*) AS anchor_receipts, sum(CAST(round((e.price) * 100) AS BIGINT) * e.qty) AS rev
  FROM ab JOIN el e ON ab.receipt_id = e.receipt_id GROUP BY ab.date
)
SELECT d.date, (CASE WHEN (d.total_receipts) > 0 THEN sign(d.rev) * ((CAST(200 AS HUGEINT) * abs(d.rev) + 100 * (d.total_receipts)) // (200 * CAST((d.total_receipts) AS HUGEINT))) / 100.0 END) AS revenue_per_receipt,
       (CASE WHEN (a.anchor_receipts) > 0 THEN sign(a.rev) * ((CAST(200 AS HUGEINT) * abs(a.rev) + 100 * (a.anchor_receipts)) // (200 * CAST((a.anchor_receipts) AS HUGEINT))) / 100.0 END) AS revenue_per_anchor_customer,
       a.anchor_receipts, d.total_receipts
FROM dly d JOIN anc2 a ON d.date = a.date
