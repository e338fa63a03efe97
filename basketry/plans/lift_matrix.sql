WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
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
)
SELECT anchor_family, addon_family, addon_receipts, anchor_count,
       (CASE WHEN (anchor_count) > 0 THEN ((CAST(2000 AS HUGEINT) * (addon_receipts) + (anchor_count)) // (2 * CAST((anchor_count) AS HUGEINT))) / 10.0 END) AS attach_rate_pct,
       (CASE WHEN (all_receipts) > 0 THEN ((CAST(2000 AS HUGEINT) * (base_receipts) + (all_receipts)) // (2 * CAST((all_receipts) AS HUGEINT))) / 10.0 END) AS baseline_rate_pct,
       (CASE WHEN (anchor_count * base_receipts) > 0 THEN ((CAST(200 AS HUGEINT) * (addon_receipts * all_receipts) + (anchor_count * base_receipts)) // (2 * CAST((anchor_count * base_receipts) AS HUGEINT))) / 100.0 END) AS lift
FROM lmc
