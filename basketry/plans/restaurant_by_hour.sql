SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS num_orders,
       (CASE WHEN (count(basket_value)) > 0 THEN sign(sum(CAST(round((basket_value) * 100) AS BIGINT))) * ((CAST(200 AS HUGEINT) * abs(sum(CAST(round((basket_value) * 100) AS BIGINT))) + 100 * (count(basket_value))) // (200 * CAST((count(basket_value)) AS HUGEINT))) / 100.0 END) AS avg_order_value
FROM restaurant_orders GROUP BY 1
