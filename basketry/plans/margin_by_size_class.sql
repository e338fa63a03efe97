WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
m AS (SELECT size_class, sum(CAST(round((margin) * 100) AS BIGINT) * qty) AS tm, sum(CAST(round((price) * 100) AS BIGINT) * qty) AS tr FROM el GROUP BY size_class)
SELECT size_class, tm / 100.0 AS total_margin, tr / 100.0 AS total_revenue,
       (CASE WHEN ((SELECT sum(tm) FROM m)) > 0 THEN ((CAST(2000 AS HUGEINT) * (tm) + ((SELECT sum(tm) FROM m))) // (2 * CAST(((SELECT sum(tm) FROM m)) AS HUGEINT))) / 10.0 END) AS pct_of_total_margin
FROM m
