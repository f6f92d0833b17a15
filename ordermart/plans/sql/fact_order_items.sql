SELECT order_id, order_item_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, shipping_limit_date,
  product_revenue, freight_value, total_item_value, delivery_days, estimated_delivery_days, delay_days, is_late
FROM fact
