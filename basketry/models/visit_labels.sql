SELECT DISTINCT loyalty_id, CAST(ts AS DATE) AS date, 1 AS visited_restaurant FROM restaurant_orders
