SELECT loyalty_id, CAST(ts AS DATE) AS date, order_id, basket_value FROM restaurant_orders
