, places AS (SELECT c.customer_state, c.customer_city, g.zip_code_prefix AS customer_zip_code_prefix, g.latitude, g.longitude,
  count(DISTINCT order_id) AS total_orders,
  count(*) AS total_order_items,
  sum(total_item_value) AS total_revenue,
  sum(product_revenue) AS product_revenue,
  sum(freight_value) AS freight_revenue,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
  avg(review_score) AS average_review_score,
  avg(delivery_days) AS average_delivery_days,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(total_item_value) AS DOUBLE), 0) AS freight_ratio
FROM fr JOIN dim_customer c ON c.customer_id = fr.customer_id
LEFT JOIN dim_geolocation g ON g.zip_code_prefix = c.geo_zip
GROUP BY c.customer_state, c.customer_city, g.zip_code_prefix, g.latitude, g.longitude),
states AS (SELECT customer_state, sum(total_revenue) AS total_revenue, sum(product_revenue) AS product_revenue,
  sum(freight_revenue) AS freight_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(sum(total_order_items) AS BIGINT) AS total_order_items,
  CAST(sum(total_revenue) AS DOUBLE) / sum(total_orders) AS average_order_value,
  avg(average_review_score) AS average_review_score, avg(late_delivery_rate) AS late_delivery_rate,
  avg(average_delivery_days) AS average_delivery_days,
  CAST(sum(freight_revenue) AS DOUBLE) / nullif(CAST(sum(total_revenue) AS DOUBLE), 0) AS freight_ratio
FROM places GROUP BY customer_state)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_state) AS INTEGER) AS revenue_rank,
  customer_state, total_orders, total_order_items, total_revenue, product_revenue, freight_revenue,
  average_order_value, average_review_score, average_delivery_days, late_delivery_rate, freight_ratio
FROM states WHERE customer_state IS NOT NULL ORDER BY revenue_rank LIMIT 5
