WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, l.qty,
         p.family, p.size_class, p.sku, p.price, p.margin,
         CAST(l.ts AS DATE) AS date,
         p.size_class = 'LARGE' AS is_anchor,
         p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
bf AS (
  SELECT receipt_id, sum(price * qty) AS basket_value, CAST(sum(qty) AS BIGINT) AS item_count,
         count(*) FILTER (WHERE size_class = 'SMALL') AS addon_count,
         count(*) FILTER (WHERE family = 'DECOR') AS decor_count,
         count(*) FILTER (WHERE family = 'KITCHENWARE') AS kitchen_count,
         count(*) FILTER (WHERE family = 'LAMPS') AS lamp_count,
         count(DISTINCT family) AS family_diversity
  FROM el GROUP BY receipt_id
)
SELECT * FROM bf
