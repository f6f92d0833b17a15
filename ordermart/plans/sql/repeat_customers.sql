SELECT c.customer_unique_id, count(DISTINCT fr.order_id) AS total_orders, count(*) AS total_order_items,
  sum(fr.total_item_value) AS total_revenue, min(fr.order_purchase_timestamp) AS first_purchase,
  max(fr.order_purchase_timestamp) AS last_purchase
FROM fr JOIN dim_customer c ON c.customer_id = fr.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT fr.order_id) > 1
