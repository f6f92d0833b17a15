SELECT (SELECT count(DISTINCT order_id) FROM oh) AS total_orders,
  count(*) AS total_items, count(DISTINCT product_id) AS products_sold, count(DISTINCT seller_id) AS sellers_active,
  CAST(coalesce(sum(price), 0) AS DOUBLE) AS product_revenue, CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS freight_revenue,
  CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DOUBLE) AS total_revenue,
  coalesce(CAST(sum(price) AS DOUBLE) / nullif((SELECT count(DISTINCT order_id) FROM oh), 0), 0) AS average_order_value,
  coalesce(100.0 * CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DOUBLE), 0), 0) AS freight_pct,
  (SELECT avg(review_score) FROM orv) AS average_review_score
FROM oi
