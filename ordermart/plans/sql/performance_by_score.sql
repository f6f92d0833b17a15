SELECT review_score,
  count(DISTINCT order_id) AS total_orders,
  sum(total_item_value) AS total_revenue,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
  avg(delivery_days) AS average_delivery_days,
  avg(delay_days) AS average_delay_days,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  avg(review_response_days) AS average_review_response_days
FROM fr GROUP BY review_score ORDER BY review_score ASC NULLS LAST
