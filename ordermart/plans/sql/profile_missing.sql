SELECT feed, column_name, missing_count, round(100.0 * missing_count / n, 2) AS missing_pct FROM (
SELECT 'order_headers' AS feed, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_approved_at' AS column_name, count(*) FILTER (WHERE order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_headers' AS feed, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_items' AS feed, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'shipping_limit_date' AS column_name, count(*) FILTER (WHERE shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_items' AS feed, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL) AS missing_count, count(*) AS n FROM order_items
UNION ALL SELECT 'order_payments' AS feed, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_payments
UNION ALL SELECT 'order_payments' AS feed, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count, count(*) AS n FROM order_payments
UNION ALL SELECT 'order_payments' AS feed, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL OR payment_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_payments
UNION ALL SELECT 'order_payments' AS feed, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count, count(*) AS n FROM order_payments
UNION ALL SELECT 'order_payments' AS feed, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS missing_count, count(*) AS n FROM order_payments
UNION ALL SELECT 'order_reviews' AS feed, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL OR review_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'review_comment_title' AS column_name, count(*) FILTER (WHERE review_comment_title IS NULL OR review_comment_title IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'review_comment_message' AS column_name, count(*) FILTER (WHERE review_comment_message IS NULL OR review_comment_message IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL OR review_creation_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'order_reviews' AS feed, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM order_reviews
UNION ALL SELECT 'shoppers' AS feed, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM shoppers
UNION ALL SELECT 'shoppers' AS feed, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL OR customer_unique_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM shoppers
UNION ALL SELECT 'shoppers' AS feed, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count, count(*) AS n FROM shoppers
UNION ALL SELECT 'shoppers' AS feed, 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM shoppers
UNION ALL SELECT 'shoppers' AS feed, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM shoppers
UNION ALL SELECT 'zip_geolocation' AS feed, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count, count(*) AS n FROM zip_geolocation
UNION ALL SELECT 'zip_geolocation' AS feed, 'geolocation_lat' AS column_name, count(*) FILTER (WHERE geolocation_lat IS NULL) AS missing_count, count(*) AS n FROM zip_geolocation
UNION ALL SELECT 'zip_geolocation' AS feed, 'geolocation_lng' AS column_name, count(*) FILTER (WHERE geolocation_lng IS NULL) AS missing_count, count(*) AS n FROM zip_geolocation
UNION ALL SELECT 'zip_geolocation' AS feed, 'geolocation_city' AS column_name, count(*) FILTER (WHERE geolocation_city IS NULL OR geolocation_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM zip_geolocation
UNION ALL SELECT 'zip_geolocation' AS feed, 'geolocation_state' AS column_name, count(*) FILTER (WHERE geolocation_state IS NULL OR geolocation_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM zip_geolocation
UNION ALL SELECT 'products' AS feed, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_name_lenght' AS column_name, count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_description_lenght' AS column_name, count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_length_cm' AS column_name, count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_height_cm' AS column_name, count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'products' AS feed, 'product_width_cm' AS column_name, count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count, count(*) AS n FROM products
UNION ALL SELECT 'sellers' AS feed, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM sellers
UNION ALL SELECT 'sellers' AS feed, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count, count(*) AS n FROM sellers
UNION ALL SELECT 'sellers' AS feed, 'seller_city' AS column_name, count(*) FILTER (WHERE seller_city IS NULL OR seller_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM sellers
UNION ALL SELECT 'sellers' AS feed, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL OR seller_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM sellers
UNION ALL SELECT 'category_translation' AS feed, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM category_translation
UNION ALL SELECT 'category_translation' AS feed, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE product_category_name_english IS NULL OR product_category_name_english IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_count, count(*) AS n FROM category_translation
) WHERE missing_count > 0
