SELECT c.customer_state, p.product_category_name_english,
  sum(total_item_value) AS total_revenue,
  count(DISTINCT order_id) AS total_orders,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  avg(delivery_days) AS average_delivery_days
FROM fr JOIN dim_customer c ON c.customer_id = fr.customer_id JOIN dim_product p ON p.product_id = fr.product_id
GROUP BY c.customer_state, p.product_category_name_english
