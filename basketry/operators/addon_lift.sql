WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
base AS (
  SELECT product_id, family AS addon_family, CAST(sum(qty) AS BIGINT) AS total_qty,
         (SELECT CAST(sum(qty) AS BIGINT) FROM el WHERE is_addon) AS total_qty_all
  FROM el WHERE is_addon GROUP BY product_id, family
),
ap AS (SELECT DISTINCT receipt_id, family AS anchor_family FROM el WHERE is_anchor),
ac AS (SELECT anchor_family, count(*) AS anchor_receipts FROM ap GROUP BY anchor_family),
ad AS (SELECT DISTINCT receipt_id, product_id, family AS addon_family FROM el WHERE is_addon),
co AS (
  SELECT ap.anchor_family, ad.product_id, ad.addon_family, count(DISTINCT ap.receipt_id) AS addon_receipts
  FROM ap JOIN ad ON ap.receipt_id = ad.receipt_id GROUP BY ALL
),
coc AS (
  SELECT co.*, ac.anchor_receipts FROM co JOIN ac ON co.anchor_family IS NOT DISTINCT FROM ac.anchor_family
),
lift AS (
  SELECT c.anchor_family, c.product_id, c.addon_family, c.addon_receipts, c.anchor_receipts,
         c.addon_receipts / c.anchor_receipts AS p_addon_given_anchor,
         b.total_qty / b.total_qty_all AS p_addon,
         CASE WHEN b.total_qty / b.total_qty_all > 0
              THEN (c.addon_receipts / c.anchor_receipts) / (b.total_qty / b.total_qty_all) END AS lift,
         b.total_qty, b.total_qty_all
  FROM coc c JOIN base b ON c.product_id = b.product_id
)
SELECT anchor_family, product_id, addon_family, addon_receipts, anchor_receipts, p_addon_given_anchor, p_addon, lift FROM lift
