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
),
lmc AS (
  SELECT ap.anchor_family, dp.addon_family, count(*) AS addon_receipts, a.anchor_count,
         bb.base_receipts, (SELECT count(DISTINCT receipt_id) FROM receipt_lines) AS all_receipts
  FROM (SELECT DISTINCT receipt_id, family AS anchor_family FROM el WHERE size_class = 'LARGE') ap
  JOIN (SELECT DISTINCT receipt_id, family AS addon_family FROM el WHERE size_class = 'SMALL') dp
    ON ap.receipt_id = dp.receipt_id
  JOIN (SELECT family, count(DISTINCT receipt_id) AS anchor_count FROM el WHERE size_class = 'LARGE' GROUP BY family) a
    ON a.family IS NOT DISTINCT FROM ap.anchor_family
  JOIN (SELECT family, count(DISTINCT receipt_id) AS base_receipts FROM el WHERE size_class = 'SMALL' GROUP BY family) bb
    ON bb.family IS NOT DISTINCT FROM dp.addon_family
  GROUP BY ap.anchor_family, dp.addon_family, a.anchor_count, bb.base_receipts
),
fam_conv AS (
  SELECT anchor_family,
         count(DISTINCT CASE WHEN date IS NOT NULL AND loyalty_id IS NOT NULL THEN (date, loyalty_id) END) AS anchor_customers,
         count(DISTINCT CASE WHEN hit THEN (date, loyalty_id) END) AS restaurant_customers
  FROM (
    SELECT DISTINCT f.family AS anchor_family, ab.date, ab.loyalty_id,
           EXISTS (SELECT 1 FROM restaurant_orders r
                   WHERE r.loyalty_id = ab.loyalty_id AND CAST(r.ts AS DATE) = ab.date) AS hit
    FROM ab JOIN (SELECT DISTINCT receipt_id, family FROM el WHERE size_class = 'LARGE') f
      ON ab.receipt_id = f.receipt_id
  ) x GROUP BY anchor_family
)
SELECT f.anchor_family, f.total_anchor_receipts, f.total_attached_receipts,
       f.total_attached_receipts / f.total_anchor_receipts AS attach_rate,
       t.addon_family AS top_addon_family, t.lift AS top_addon_lift,
       CASE WHEN c.anchor_customers > 0 THEN c.restaurant_customers / c.anchor_customers END AS restaurant_conversion
FROM (SELECT anchor_family, CAST(sum(anchor_receipts) AS BIGINT) AS total_anchor_receipts,
             CAST(sum(attached_receipts) AS BIGINT) AS total_attached_receipts FROM am GROUP BY anchor_family) f
LEFT JOIN (
  SELECT anchor_family, addon_family, lift FROM (
    SELECT anchor_family, addon_family, (addon_receipts / anchor_count) / (base_receipts / all_receipts) AS lift,
           row_number() OVER (PARTITION BY anchor_family
                              ORDER BY (addon_receipts / anchor_count) / (base_receipts / all_receipts) DESC, addon_family) AS rn
    FROM lmc) z WHERE rn = 1
) t ON t.anchor_family IS NOT DISTINCT FROM f.anchor_family
LEFT JOIN fam_conv c ON c.anchor_family IS NOT DISTINCT FROM f.anchor_family
