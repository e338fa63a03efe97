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
rcd AS (
  SELECT CAST(ts AS DATE) AS date, loyalty_id, count(*) AS n_orders, sum(basket_value) AS value
  FROM restaurant_orders WHERE loyalty_id IS NOT NULL GROUP BY 1, 2
),
conv AS (
  SELECT d.date, count(*) AS anchor_customers, count(r.n_orders) AS restaurant_customers,
         coalesce(sum(r.value), 0) AS restaurant_value,
         count(r.n_orders) / count(*) AS restaurant_conversion
  FROM (SELECT DISTINCT date, loyalty_id FROM ab) d
  LEFT JOIN rcd r ON d.date = r.date AND d.loyalty_id = r.loyalty_id
  GROUP BY d.date
)
SELECT date, (CASE WHEN (anchor_customers) > 0 THEN ((CAST(2000 AS HUGEINT) * (restaurant_customers) + (anchor_customers)) // (2 * CAST((anchor_customers) AS HUGEINT))) / 10.0 END) AS conversion_rate_pct,
       anchor_customers, restaurant_customers, round(restaurant_value, 2) AS total_restaurant_revenue
FROM conv
