WITH el AS (
  SELECT l.receipt_id, l.store_id, l.ts, l.loyalty_id, l.product_id, p.family, p.size_class
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
ctx AS (
  SELECT receipt_id, ts, loyalty_id, family FROM el WHERE size_class = 'LARGE'
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY ts NULLS LAST, product_id, family NULLS LAST, store_id, loyalty_id NULLS LAST) = 1
),
categories AS (
  SELECT unnest(['CHAIRS', 'LAMPS', 'TEXTILES', 'KITCHENWARE', 'DECOR', 'STORAGE']) AS category, unnest(range(6)) AS place
),
rates AS (
  SELECT c.family AS anchor_family, k.category, k.place,
         avg(CASE WHEN EXISTS (SELECT 1 FROM el e WHERE e.receipt_id = c.receipt_id AND e.family = k.category) THEN 1 ELSE 0 END) AS rate
  FROM ctx c JOIN loyalty_members m ON m.loyalty_id = c.loyalty_id CROSS JOIN categories k GROUP BY ALL
),
customers AS (
  SELECT loyalty_id, family AS anchor_family FROM ctx WHERE loyalty_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loyalty_id ORDER BY ts DESC NULLS LAST, receipt_id DESC) = 1
)
SELECT c.loyalty_id, CAST(row_number() OVER (PARTITION BY c.loyalty_id ORDER BY rate DESC, place) AS INTEGER) AS offer_rank,
       c.anchor_family, r.category, r.rate
FROM customers c JOIN rates r ON r.anchor_family = c.anchor_family
WHERE NOT EXISTS (SELECT 1 FROM el e WHERE e.loyalty_id = c.loyalty_id AND e.family = r.category)
QUALIFY offer_rank <= 3
