, fc AS (SELECT fr.*, p.product_category_name_english, p.product_category_name FROM fr JOIN dim_product p ON p.product_id = fr.product_id),
cat AS (SELECT product_category_name_english, product_category_name,
  count(DISTINCT order_id) AS total_orders,
  count(*) AS total_order_items,
  sum(total_item_value) AS total_revenue,
  sum(product_revenue) AS product_revenue,
  sum(freight_value) AS freight_revenue,
  CAST(sum(total_item_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
  avg(review_score) AS average_review_score,
  avg(delivery_days) AS average_delivery_days,
  CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_delivery_rate,
  CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(total_item_value) AS DOUBLE), 0) AS freight_ratio
FROM fc GROUP BY product_category_name_english, product_category_name)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category_name_english, product_category_name) AS INTEGER) AS revenue_rank,
  product_category_name_english, total_revenue, total_orders, late_delivery_rate, average_review_score, freight_ratio
FROM cat ORDER BY revenue_rank LIMIT 5
