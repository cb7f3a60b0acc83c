WITH
s_orders_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
             customer_id DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST) AS rn
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
s_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_past_estimate,
         CASE WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END AS is_late,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS transit_days
  FROM s_orders_ranked WHERE rn = 1
),
s_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY customer_unique_id DESC NULLS LAST, customer_state DESC NULLS LAST,
               customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST) AS rn
    FROM customers) WHERE rn = 1
),
s_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
         coalesce(freight_value, 0.0) AS freight_value
  FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
s_payments AS (SELECT * FROM order_payments),
s_reviews AS (
  SELECT review_id, order_id,
         CASE WHEN regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END AS review_score,
         coalesce(review_comment_title, '') AS review_comment_title,
         coalesce(review_comment_message, '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM order_reviews WHERE order_id IS NOT NULL
),
s_products AS (
  SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST,
               product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST,
               product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST,
               product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name) FROM products)
  ) WHERE rn = 1
),
s_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id
      ORDER BY seller_state DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST) AS rn
    FROM sellers) WHERE rn = 1
),
s_geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geolocation_zip_code_prefix
      ORDER BY geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST,
               geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST) AS rn
    FROM geolocation) WHERE rn = 1
),
s_translation AS (SELECT * FROM category_translation),
