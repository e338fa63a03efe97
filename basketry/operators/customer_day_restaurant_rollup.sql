SELECT loyalty_id, CAST(ts AS DATE) AS date, count(*) AS orders,
       count(DISTINCT order_id) AS distinct_orders, sum(basket_value) AS value, min(ts) AS first_order_ts
FROM restaurant_orders GROUP BY 1, 2
