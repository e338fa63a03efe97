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
bf AS (
  SELECT receipt_id, sum(price * qty) AS basket_value, CAST(sum(qty) AS BIGINT) AS item_count,
         count(*) FILTER (WHERE size_class = 'SMALL') AS addon_count,
         count(*) FILTER (WHERE family = 'DECOR') AS decor_count,
         count(*) FILTER (WHERE family = 'KITCHENWARE') AS kitchen_count,
         count(*) FILTER (WHERE family = 'LAMPS') AS lamp_count,
         count(DISTINCT family) AS family_diversity
  FROM el GROUP BY receipt_id
),
pds AS (
  SELECT c.receipt_id, b.basket_value, b.item_count, b.addon_count, b.decor_count, b.kitchen_count, b.lamp_count,
         b.family_diversity, m.household_size, m.home_distance_km,
         CASE WHEN c.dow IS NULL THEN NULL WHEN c.dow IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN c.hour IS NULL THEN NULL WHEN c.hour >= 14 THEN 1 ELSE 0 END AS is_afternoon,
         CASE WHEN v.loyalty_id IS NULL THEN 0 ELSE 1 END AS visited_restaurant
  FROM ctx c JOIN bf b ON c.receipt_id = b.receipt_id
  JOIN loyalty_members m ON c.loyalty_id = m.loyalty_id
  LEFT JOIN (SELECT DISTINCT loyalty_id, CAST(ts AS DATE) AS date FROM restaurant_orders) v
    ON v.loyalty_id = c.loyalty_id AND v.date = c.date
),
dated AS (
  SELECT p.* EXCLUDE (receipt_id) REPLACE (round(CAST(basket_value AS DECIMAL(28, 6)), 2) AS basket_value), c.date
  FROM pds p JOIN ctx c ON c.receipt_id = p.receipt_id WHERE c.date IS NOT NULL
),
cells AS (
  SELECT CASE WHEN date >= (SELECT min(date) FROM dated) + 28 THEN CAST(date_trunc('week', date) AS DATE) END AS week, f.feature, f.value
  FROM dated, LATERAL (SELECT unnest([
    {'feature': 'basket_value', 'value': CAST(basket_value AS DOUBLE)}, {'feature': 'item_count', 'value': item_count},
    {'feature': 'addon_count', 'value': addon_count}, {'feature': 'decor_count', 'value': decor_count},
    {'feature': 'kitchen_count', 'value': kitchen_count}, {'feature': 'lamp_count', 'value': lamp_count},
    {'feature': 'family_diversity', 'value': family_diversity}, {'feature': 'household_size', 'value': household_size},
    {'feature': 'home_distance_km', 'value': home_distance_km}, {'feature': 'is_weekend', 'value': is_weekend},
    {'feature': 'is_afternoon', 'value': is_afternoon}, {'feature': 'visited_restaurant', 'value': visited_restaurant}
  ]) AS f) u
),
weeks AS (
  SELECT week, feature, count(*) AS row_count, count(*) FILTER (value IS NULL) / count(*) AS null_share, avg(value) AS mean_value
  FROM cells WHERE week IS NOT NULL GROUP BY week, feature
),
-- Every value of a feature for every week, with how many rows of the week and of the reference period have it.
grid AS (
  SELECT w.week, v.feature, v.value, coalesce(o.n, 0) AS own, coalesce(r.n, 0) AS ref
  FROM (SELECT DISTINCT feature, value FROM cells WHERE value IS NOT NULL) v
  JOIN weeks w ON w.feature = v.feature
  LEFT JOIN (SELECT week, feature, value, count(*) AS n FROM cells GROUP BY ALL) o ON o.week = w.week AND o.feature = v.feature AND o.value = v.value
  LEFT JOIN (SELECT feature, value, count(*) AS n FROM cells WHERE week IS NULL GROUP BY ALL) r ON r.feature = v.feature AND r.value = v.value
),
shares AS (
  SELECT week, feature, sum(own) OVER upto / nullif(sum(own) OVER whole, 0) - sum(ref) OVER upto / nullif(sum(ref) OVER whole, 0) AS gap
  FROM grid
  WINDOW upto AS (PARTITION BY week, feature ORDER BY value), whole AS (PARTITION BY week, feature)
)
SELECT w.week, w.feature, w.row_count, w.null_share, w.mean_value, s.distance
FROM weeks w LEFT JOIN (SELECT week, feature, max(abs(gap)) AS distance FROM shares GROUP BY ALL) s ON s.week = w.week AND s.feature = w.feature
