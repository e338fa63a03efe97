WITH anchors AS (
  SELECT DISTINCT loyalty_id FROM receipt_lines l JOIN products p ON l.product_id = p.product_id AND p.size_class = 'LARGE'
  WHERE loyalty_id IS NOT NULL
),
orders AS (
  SELECT order_id, CASE WHEN loyalty_id IN (FROM anchors) THEN 'Anchor Customer' ELSE 'Non-Anchor' END AS customer_type,
         list_filter(list_transform(string_split(items, ';'), lambda c: upper(trim(c))), lambda c: c <> '') AS codes
  FROM (SELECT DISTINCT * FROM restaurant_orders) o
),
dishes AS (SELECT order_id, customer_type, unnest(codes) AS menu_code FROM orders)
SELECT d.customer_type, menu_code, count(DISTINCT order_id) AS orders, count(*) AS servings,
       count(DISTINCT order_id) / (SELECT count(*) FROM orders o WHERE len(codes) > 0 AND o.customer_type = d.customer_type) AS order_share
FROM dishes d GROUP BY d.customer_type, menu_code
