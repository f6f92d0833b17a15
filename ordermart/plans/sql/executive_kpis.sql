SELECT
  sum(total_item_value) AS total_revenue,
  sum(product_revenue) AS product_revenue,
  sum(freight_value) AS freight_revenue,
  count(DISTINCT order_id) AS total_orders,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  avg(review_score) AS average_review_score,
  avg(delivery_days) AS average_delivery_days,
  CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(total_item_value) AS DOUBLE), 0) AS freight_ratio
FROM fr
