WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
)
SELECT date, coalesce(sum(CAST(round((price) * 100) AS BIGINT) * qty) FILTER (WHERE size_class = 'LARGE'), 0) / 100.0 AS anchor_revenue,
       coalesce(sum(CAST(round((price) * 100) AS BIGINT) * qty) FILTER (WHERE size_class = 'SMALL'), 0) / 100.0 AS addon_revenue
FROM el GROUP BY date
