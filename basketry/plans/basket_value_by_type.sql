WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
r AS (
  SELECT receipt_id, CASE WHEN bool_or(coalesce(size_class = 'LARGE', false)) THEN 'Anchor' ELSE 'Non-Anchor' END AS basket_type,
         sum(CAST(round((price) * 100) AS BIGINT) * qty) AS v, count(DISTINCT product_id) AS items
  FROM el GROUP BY receipt_id
)
SELECT basket_type, count(*) AS num_baskets, (CASE WHEN (count(v)) > 0 THEN sign(sum(v)) * ((CAST(200 AS HUGEINT) * abs(sum(v)) + 100 * (count(v))) // (200 * CAST((count(v)) AS HUGEINT))) / 100.0 END) AS avg_basket_value,
       (CASE WHEN (count(*)) > 0 THEN ((CAST(20 AS HUGEINT) * (sum(items)) + (count(*))) // (2 * CAST((count(*)) AS HUGEINT))) / 10.0 END) AS avg_item_count
FROM r GROUP BY basket_type
