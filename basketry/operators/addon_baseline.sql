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
)
SELECT product_id, addon_family, total_qty, total_qty_all, total_qty / total_qty_all AS p_addon FROM base
