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
),
flags AS (
  SELECT c.receipt_id, c.loyalty_id, c.family AS anchor_family,
         f.has_chairs,
         f.has_lamps,
         f.has_textiles,
         f.has_kitchenware,
         f.has_decor,
         f.has_storage,
         m.home_distance_km, m.household_size
  FROM ctx c JOIN (
    SELECT receipt_id,
           CAST(max(CASE WHEN family = 'CHAIRS' THEN 1 ELSE 0 END) AS INTEGER) AS has_chairs,
           CAST(max(CASE WHEN family = 'LAMPS' THEN 1 ELSE 0 END) AS INTEGER) AS has_lamps,
           CAST(max(CASE WHEN family = 'TEXTILES' THEN 1 ELSE 0 END) AS INTEGER) AS has_textiles,
           CAST(max(CASE WHEN family = 'KITCHENWARE' THEN 1 ELSE 0 END) AS INTEGER) AS has_kitchenware,
           CAST(max(CASE WHEN family = 'DECOR' THEN 1 ELSE 0 END) AS INTEGER) AS has_decor,
           CAST(max(CASE WHEN family = 'STORAGE' THEN 1 ELSE 0 END) AS INTEGER) AS has_storage
    FROM el GROUP BY receipt_id
  ) f ON c.receipt_id = f.receipt_id
  JOIN loyalty_members m ON c.loyalty_id = m.loyalty_id
)
SELECT * FROM flags
