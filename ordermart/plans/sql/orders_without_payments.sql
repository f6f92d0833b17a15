SELECT DISTINCT o.order_id, o.order_status FROM oh o
WHERE NOT EXISTS (SELECT 1 FROM op p WHERE p.order_id = o.order_id)
