SELECT s.customer_state, CAST(sum(i.price + i.freight_value) AS DOUBLE) AS revenue
FROM oi i LEFT JOIN oh o ON o.order_id = i.order_id LEFT JOIN sh s ON s.customer_id = o.customer_id
GROUP BY s.customer_state ORDER BY revenue DESC, s.customer_state ASC NULLS LAST
