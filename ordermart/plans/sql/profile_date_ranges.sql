SELECT column_name, min(t) AS min_time, max(t) AS max_time, count(*) FILTER (WHERE t IS NULL) AS missing_count
FROM (SELECT 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS t FROM oh UNION ALL SELECT 'order_approved_at' AS column_name, order_approved_at AS t FROM oh UNION ALL SELECT 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS t FROM oh UNION ALL SELECT 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS t FROM oh UNION ALL SELECT 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS t FROM oh)
GROUP BY column_name
