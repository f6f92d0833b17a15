-- Shared cleaning of the raw feeds (DuckDB).  Missing tokens become NULL,
-- time text is parsed only in its two valid forms, money is exact cents,
-- and city text is trimmed, lower-cased and stripped of accents, with the
-- compatibility forms found in addresses ('º', 'ª', '´') folded as NFKD does.
WITH
oh AS (
  SELECT
    CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
    CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_status END AS order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM order_headers
),
oi AS (
  SELECT
    CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
    order_item_id,
    CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id,
    CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE seller_id END AS seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
    CAST(price AS DECIMAL(14,2)) AS price,
    CAST(freight_value AS DECIMAL(14,2)) AS freight_value,
    line_no
  FROM order_items
),
op AS (
  SELECT order_id, payment_sequential,
    CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_type END AS payment_type,
    payment_installments,
    CAST(payment_value AS DECIMAL(14,2)) AS payment_value
  FROM order_payments
),
orv AS (
  SELECT review_id, order_id, review_score,
    CASE WHEN review_comment_title IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE review_comment_title END AS review_comment_title,
    CASE WHEN review_comment_message IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE review_comment_message END AS review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(review_creation_date AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
  FROM order_reviews
),
sh AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
    CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_city END AS customer_city,
    CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_state END AS customer_state,
    line_no
  FROM shoppers
),
geo AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
    CASE WHEN geolocation_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE geolocation_city END AS geolocation_city,
    CASE WHEN geolocation_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE geolocation_state END AS geolocation_state
  FROM zip_geolocation
),
pr AS (
  SELECT product_id,
    CASE WHEN product_category_name IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_category_name END AS product_category_name,
    product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm, line_no
  FROM products
),
se AS (
  SELECT seller_id, seller_zip_code_prefix,
    CASE WHEN seller_city IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE seller_city END AS seller_city,
    CASE WHEN seller_state IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE seller_state END AS seller_state,
    line_no
  FROM sellers
),
ct AS (
  SELECT product_category_name, product_category_name_english, line_no FROM category_translation
),

geo_rows AS (
  SELECT geolocation_zip_code_prefix AS zip, strip_accents(replace(replace(replace(lower(regexp_replace(geolocation_city, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'º', 'o'), 'ª', 'a'), '´', ' ')) AS city, upper(regexp_replace(geolocation_state, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS state,
    geolocation_lat AS lat, geolocation_lng AS lng
  FROM geo WHERE geolocation_zip_code_prefix IS NOT NULL
),
geo_mode AS (
  SELECT zip, city, state,
    row_number() OVER (PARTITION BY zip ORDER BY n DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS rn
  FROM (SELECT zip, city, state, count(*) AS n FROM geo_rows GROUP BY zip, city, state)
),
dim_geolocation AS (
  SELECT g.zip AS zip_code_prefix, m.city, m.state,
    round(avg(g.lat), 6) AS latitude, round(avg(g.lng), 6) AS longitude,
    CAST(count(*) AS INTEGER) AS source_row_count
  FROM geo_rows g JOIN geo_mode m ON m.zip = g.zip AND m.rn = 1
  GROUP BY g.zip, m.city, m.state
),
dim_customer AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    g.zip_code_prefix AS geo_zip, g.zip_code_prefix IS NOT NULL AS geo_matched
  FROM (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
      strip_accents(replace(replace(replace(lower(regexp_replace(customer_city, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'º', 'o'), 'ª', 'a'), '´', ' ')) AS customer_city, upper(regexp_replace(customer_state, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS customer_state,
      row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
    FROM sh
  ) c
  LEFT JOIN dim_geolocation g
    ON g.zip_code_prefix IS NOT DISTINCT FROM c.customer_zip_code_prefix
   AND g.city IS NOT DISTINCT FROM c.customer_city
   AND g.state IS NOT DISTINCT FROM c.customer_state
  WHERE c.rn = 1
),
dim_seller AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
    g.zip_code_prefix AS geo_zip, g.zip_code_prefix IS NOT NULL AS geo_matched
  FROM (
    SELECT seller_id, seller_zip_code_prefix,
      strip_accents(replace(replace(replace(lower(regexp_replace(seller_city, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'º', 'o'), 'ª', 'a'), '´', ' ')) AS seller_city, upper(regexp_replace(seller_state, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS seller_state,
      row_number() OVER (PARTITION BY seller_id ORDER BY line_no) AS rn
    FROM se
  ) s
  LEFT JOIN dim_geolocation g
    ON g.zip_code_prefix IS NOT DISTINCT FROM s.seller_zip_code_prefix
   AND g.city IS NOT DISTINCT FROM s.seller_city
   AND g.state IS NOT DISTINCT FROM s.seller_state
  WHERE s.rn = 1
),
translation AS (
  SELECT name, english FROM (
    SELECT coalesce(product_category_name, 'unknown') AS name, product_category_name_english AS english,
      row_number() OVER (PARTITION BY coalesce(product_category_name, 'unknown') ORDER BY line_no) AS rn
    FROM ct
  ) WHERE rn = 1
),
dim_product AS (
  SELECT p.product_id, p.product_category_name,
    coalesce(t.english, 'unknown') AS product_category_name_english,
    CAST(p.product_name_lenght AS INTEGER) AS product_name_length,
    CAST(p.product_description_lenght AS INTEGER) AS product_description_length,
    CAST(p.product_photos_qty AS INTEGER) AS product_photos_qty,
    CAST(p.product_weight_g AS DECIMAL(12,2)) AS product_weight_g,
    CAST(p.product_length_cm AS DECIMAL(12,2)) AS product_length_cm,
    CAST(p.product_height_cm AS DECIMAL(12,2)) AS product_height_cm,
    CAST(p.product_width_cm AS DECIMAL(12,2)) AS product_width_cm,
    CAST(CAST(p.product_length_cm AS DECIMAL(12,2)) * CAST(p.product_height_cm AS DECIMAL(12,2))
         * CAST(p.product_width_cm AS DECIMAL(12,2)) AS DECIMAL(18,2)) AS product_volume_cm3
  FROM (
    SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
      product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
      product_length_cm, product_height_cm, product_width_cm,
      row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn
    FROM pr
  ) p LEFT JOIN translation t ON t.name = p.product_category_name
  WHERE p.rn = 1
),
pay_typed AS (
  SELECT op.order_id, strip_accents(replace(replace(replace(lower(regexp_replace(op.payment_type, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'º', 'o'), 'ª', 'a'), '´', ' ')) AS ptype, op.payment_installments, op.payment_value
  FROM op
),
pay_type AS (
  SELECT order_id, ptype, sum(payment_value) AS v, count(*) AS n, max(payment_installments) AS mi
  FROM pay_typed GROUP BY order_id, ptype
),
pay_primary AS (
  SELECT order_id, ptype FROM (
    SELECT order_id, ptype, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, n DESC, ptype ASC) AS rn
    FROM pay_type WHERE ptype IS NOT NULL
  ) WHERE rn = 1
),
pay_order AS (
  SELECT order_id, sum(n) AS payment_count, count(ptype) AS payment_type_count, max(mi) AS max_payment_installments,
    sum(v) AS total_payment_value,
    bool_or(ptype = 'voucher') AS has_voucher, bool_or(ptype = 'credit_card') AS has_credit_card,
    bool_or(ptype = 'boleto') AS has_boleto, bool_or(ptype = 'debit_card') AS has_debit_card
  FROM pay_type GROUP BY order_id
),
dim_payment_summary AS (
  SELECT o.order_id,
    CAST(coalesce(p.payment_count, 0) AS INTEGER) AS payment_count,
    CAST(coalesce(p.payment_type_count, 0) AS INTEGER) AS payment_type_count,
    coalesce(pp.ptype, 'missing') AS primary_payment_type,
    CAST(coalesce(p.max_payment_installments, 0) AS INTEGER) AS max_payment_installments,
    CAST(coalesce(p.total_payment_value, 0) AS DECIMAL(14,2)) AS total_payment_value,
    coalesce(p.has_voucher, false) AS has_voucher, coalesce(p.has_credit_card, false) AS has_credit_card,
    coalesce(p.has_boleto, false) AS has_boleto, coalesce(p.has_debit_card, false) AS has_debit_card
  FROM (SELECT DISTINCT order_id FROM oh) o
  LEFT JOIN pay_order p ON p.order_id = o.order_id
  LEFT JOIN pay_primary pp ON pp.order_id = o.order_id
),
dim_review AS (
  SELECT order_id, review_id, CAST(review_score AS SMALLINT) AS review_score, review_comment_title,
    review_comment_message, review_creation_date, review_answer_timestamp,
    CAST(floor(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 86400000000.0) AS INTEGER)
      AS review_response_days,
    CAST(review_count AS INTEGER) AS review_count, true AS is_canonical_review
  FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS review_count,
      row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                         review_creation_date DESC NULLS LAST, review_id ASC NULLS LAST) AS rn
    FROM orv
  ) WHERE rn = 1
),
dates AS (
  SELECT DISTINCT CAST(t AS DATE) AS full_date FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS t FROM oh
    UNION ALL SELECT shipping_limit_date FROM oi
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM orv
  ) WHERE t IS NOT NULL
),
dim_date AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS BIGINT) AS date_sk,
    full_date, CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
    CAST(month(full_date) AS SMALLINT) AS month, monthname(full_date) AS month_name,
    CAST(day(full_date) AS SMALLINT) AS day, CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
    dayname(full_date) AS day_name, CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
    isodow(full_date) >= 6 AS is_weekend
  FROM dates
),
resolved AS (
  SELECT i.line_no, i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
    o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
    o.order_delivered_customer_date, o.order_estimated_delivery_date, i.shipping_limit_date,
    i.price AS product_revenue, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(14,2)) AS total_item_value,
    CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
    CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS estimated_delivery_days,
    CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
    CASE WHEN o.order_delivered_customer_date IS NOT NULL
         THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS is_late,
    list_filter([
      CASE WHEN c.customer_id IS NULL THEN 'customer' END,
      CASE WHEN p.product_id IS NULL THEN 'product' END,
      CASE WHEN s.seller_id IS NULL THEN 'seller' END,
      CASE WHEN ps.order_id IS NULL THEN 'payment' END,
      CASE WHEN o.order_purchase_timestamp IS NULL THEN 'purchase_date' END,
      CASE WHEN o.order_estimated_delivery_date IS NULL THEN 'estimated_date' END
    ], lambda x: x IS NOT NULL) AS missing_keys
  FROM oi i
  LEFT JOIN oh o ON o.order_id = i.order_id
  LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
  LEFT JOIN dim_product p ON p.product_id = i.product_id
  LEFT JOIN dim_seller s ON s.seller_id = i.seller_id
  LEFT JOIN dim_payment_summary ps ON ps.order_id = o.order_id
),
fact AS (
  SELECT * EXCLUDE (rn, missing_keys) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) AS rn
    FROM resolved WHERE len(missing_keys) = 0
  ) WHERE rn = 1
),
fr AS (
  SELECT f.*, r.review_score, r.review_response_days
  FROM fact f LEFT JOIN dim_review r ON r.order_id = f.order_id
)
