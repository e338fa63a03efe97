WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
ctx AS (
  SELECT receipt_id, store_id, ts, loyalty_id, family, CAST(ts AS DATE) AS date,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS dow
  FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id
              ORDER BY ts NULLS LAST, product_id NULLS LAST, family NULLS LAST, store_id NULLS LAST, loyalty_id NULLS LAST) AS rn
    FROM el WHERE size_class = 'LARGE'
  ) x WHERE rn = 1
)
SELECT * FROM ctx
