WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
s AS (
  SELECT sum(CAST(round((price) * 100) AS BIGINT) * qty) FILTER (WHERE size_class = 'LARGE') AS a,
         sum(CAST(round((price) * 100) AS BIGINT) * qty) FILTER (WHERE size_class = 'SMALL') AS d,
         count(DISTINCT receipt_id) AS n
  FROM el
),
r AS (SELECT sum(CAST(round((basket_value) * 100) AS BIGINT)) AS f FROM restaurant_orders)
SELECT a / 100.0 AS anchor_revenue, d / 100.0 AS addon_revenue, f / 100.0 AS restaurant_revenue,
       (a + d + f) / 100.0 AS total_revenue,
       (CASE WHEN (a + d) > 0 THEN ((CAST(2000 AS HUGEINT) * (d) + (a + d)) // (2 * CAST((a + d) AS HUGEINT))) / 1000.0 END) AS pct_from_addons,
       (CASE WHEN (n) > 0 THEN sign(a + d + f) * ((CAST(200 AS HUGEINT) * abs(a + d + f) + 100 * (n)) // (200 * CAST((n) AS HUGEINT))) / 100.0 END) AS avg_basket_value
FROM s, r
