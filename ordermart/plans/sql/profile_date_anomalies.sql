SELECT count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS approved_before_purchase,
  count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
  count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) AS estimated_before_purchase,
  count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
  count(order_delivered_customer_date) AS delivered_orders,
  coalesce(round(100.0 * count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / nullif(count(order_delivered_customer_date), 0), 2), 0) AS late_pct
FROM oh
