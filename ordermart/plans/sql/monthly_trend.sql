, fm AS (SELECT fr.*, d.year, d.month, d.month_name, CAST(date_trunc('month', d.full_date) AS DATE) AS month_start_date
  FROM fr JOIN dim_date d ON d.full_date = CAST(fr.order_purchase_timestamp AS DATE))
SELECT month_start_date, year, month, sum(total_item_value) AS total_revenue, count(DISTINCT order_id) AS total_orders,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM fm GROUP BY month_start_date, year, month ORDER BY month_start_date
