SELECT 'order_status' AS column_name, order_status AS value, count(*) AS row_count FROM oh GROUP BY order_status
UNION ALL SELECT 'payment_type', payment_type, count(*) FROM op GROUP BY payment_type
