SELECT CAST(row_number() OVER (ORDER BY late_delivery_rate DESC, total_revenue DESC, seller_id) AS INTEGER) AS risk_rank,
  seller_id, seller_city, seller_state, total_orders, total_revenue, late_delivery_rate, average_delivery_days,
  average_review_score
FROM (SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT order_id) AS total_orders,
  count(*) AS total_order_items,
  sum(total_item_value) AS total_revenue,
  sum(product_revenue) AS product_revenue,
  sum(freight_value) AS freight_revenue,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
  avg(review_score) AS average_review_score,
  avg(delivery_days) AS average_delivery_days,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(total_item_value) AS DOUBLE), 0) AS freight_ratio
      FROM fr JOIN dim_seller s ON s.seller_id = fr.seller_id GROUP BY s.seller_id, s.seller_city, s.seller_state)
WHERE total_revenue >= (SELECT avg(total_revenue) FROM (SELECT sum(total_item_value) AS total_revenue FROM fr GROUP BY seller_id))
ORDER BY risk_rank LIMIT 10
