, fm AS (SELECT fr.*, d.year, d.month, d.month_name, CAST(date_trunc('month', d.full_date) AS DATE) AS month_start_date
  FROM fr JOIN dim_date d ON d.full_date = CAST(fr.order_purchase_timestamp AS DATE))
SELECT year, month, month_name, month_start_date, order_status,
  count(DISTINCT order_id) AS total_orders,
  count(*) AS total_order_items,
  count(*) FILTER (WHERE is_late) AS late_delivery_count,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  avg(delivery_days) AS average_delivery_days,
  avg(estimated_delivery_days) AS average_estimated_delivery_days,
  avg(delay_days) AS average_delay_days,
  sum(total_item_value) AS total_revenue
FROM fm GROUP BY year, month, month_name, month_start_date, order_status
