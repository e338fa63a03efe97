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
ck AS (
  SELECT k.receipt_id, k.loyalty_id, k.date, f.checkout_time
  FROM (SELECT DISTINCT receipt_id, loyalty_id, date FROM ab) k
  JOIN (SELECT receipt_id, min(ts) AS checkout_time FROM receipt_lines GROUP BY receipt_id) f
    ON k.receipt_id = f.receipt_id
),
g AS (
  SELECT (sign((epoch_us(r.ts) // 1000000) - (epoch_us(ck.checkout_time) // 1000000)) * ((abs((epoch_us(r.ts) // 1000000) - (epoch_us(ck.checkout_time) // 1000000)) + 30) // 60)) AS m
  FROM restaurant_orders r JOIN ck ON r.loyalty_id = ck.loyalty_id AND CAST(r.ts AS DATE) = ck.date
)
SELECT CASE WHEN m < 0 THEN 'Before Shopping' WHEN m <= 30 THEN '0-30 min' WHEN m <= 60 THEN '31-60 min'
            WHEN m <= 120 THEN '61-120 min' WHEN m <= 180 THEN '121-180 min' ELSE 'Over 180 min' END AS time_bucket, count(*) AS num_orders,
       (CASE WHEN ((SELECT count(*) FROM g)) > 0 THEN ((CAST(2000 AS HUGEINT) * (count(*)) + ((SELECT count(*) FROM g))) // (2 * CAST(((SELECT count(*) FROM g)) AS HUGEINT))) / 10.0 END) AS pct_of_orders
FROM g GROUP BY 1
