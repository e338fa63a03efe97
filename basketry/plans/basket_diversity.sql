WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
r AS (SELECT receipt_id, count(DISTINCT family) AS fc FROM el GROUP BY receipt_id HAVING count(DISTINCT family) > 0)
SELECT fc AS family_count, count(*) AS num_baskets,
       (CASE WHEN ((SELECT count(*) FROM r)) > 0 THEN ((CAST(2000 AS HUGEINT) * (count(*)) + ((SELECT count(*) FROM r))) // (2 * CAST(((SELECT count(*) FROM r)) AS HUGEINT))) / 10.0 END) AS pct_of_baskets
FROM r GROUP BY fc
