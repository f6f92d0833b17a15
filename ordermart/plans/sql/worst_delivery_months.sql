, fm AS (SELECT fr.*, d.year, d.month, d.month_name, CAST(date_trunc('month', d.full_date) AS DATE) AS month_start_date
  FROM fr JOIN dim_date d ON d.full_date = CAST(fr.order_purchase_timestamp AS DATE))
SELECT CAST(row_number() OVER (ORDER BY late_delivery_rate DESC, total_orders DESC, month_start_date) AS INTEGER) AS late_rank,
  month_start_date, year, month, order_status, total_orders, late_delivery_count, late_delivery_rate,
  average_delivery_days, average_delay_days
FROM (SELECT month_start_date, year, month, order_status,
        count(DISTINCT order_id) AS total_orders,
  count(*) FILTER (WHERE is_late) AS late_delivery_count,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  avg(delivery_days) AS average_delivery_days,
  avg(delay_days) AS average_delay_days
      FROM fm WHERE order_status = 'delivered' GROUP BY month_start_date, year, month, order_status)
ORDER BY late_rank LIMIT 10
