SELECT line_no, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  count(*) OVER (PARTITION BY customer_id) AS copies
FROM sh QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
