WITH el AS (
  SELECT l.*, p.family, p.size_class, p.price, CAST(l.ts AS DATE) AS date
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
first_anchor AS (
  SELECT receipt_id, loyalty_id, family, date FROM el WHERE size_class = 'LARGE'
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY ts NULLS LAST, product_id NULLS LAST, family NULLS LAST,
                             store_id NULLS LAST, loyalty_id NULLS LAST) = 1
),
anchors AS (
  SELECT * FROM first_anchor
  WHERE loyalty_id IS NOT NULL AND family IS NOT NULL AND date <= (SELECT max(date) FROM el) - 30
),
addons AS (SELECT DISTINCT receipt_id, loyalty_id, family, date FROM el WHERE size_class = 'SMALL' AND family IS NOT NULL),
soonest AS (
  SELECT a.loyalty_id, a.family AS anchor_family, b.family AS addon_family, min(b.date - a.date) AS days
  FROM anchors a JOIN addons b ON a.loyalty_id = b.loyalty_id AND a.receipt_id <> b.receipt_id AND b.date - a.date BETWEEN 1 AND 30
  GROUP BY ALL
),
customers AS (SELECT family AS anchor_family, count(DISTINCT loyalty_id) AS anchor_customers FROM anchors GROUP BY family)
SELECT c.anchor_family, f.addon_family, c.anchor_customers, count(s.loyalty_id) AS returning_customers,
       count(s.loyalty_id) / c.anchor_customers AS return_rate, avg(s.days) AS avg_days
FROM customers c CROSS JOIN (SELECT DISTINCT family AS addon_family FROM addons) f
LEFT JOIN soonest s ON s.anchor_family = c.anchor_family AND s.addon_family = f.addon_family
GROUP BY c.anchor_family, f.addon_family, c.anchor_customers
