SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  CAST((r.order_purchase_timestamp IS NOT NULL AND r.order_purchase_timestamp NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND o.order_purchase_timestamp IS NULL)::INT
     + (r.order_approved_at IS NOT NULL AND r.order_approved_at NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND o.order_approved_at IS NULL)::INT
     + (r.order_delivered_carrier_date IS NOT NULL AND r.order_delivered_carrier_date NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND o.order_delivered_carrier_date IS NULL)::INT
     + (r.order_delivered_customer_date IS NOT NULL AND r.order_delivered_customer_date NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND o.order_delivered_customer_date IS NULL)::INT
     + (r.order_estimated_delivery_date IS NOT NULL AND r.order_estimated_delivery_date NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND o.order_estimated_delivery_date IS NULL)::INT
  AS INTEGER) AS invalid_times
FROM oh o JOIN order_headers r ON r.order_id = o.order_id
