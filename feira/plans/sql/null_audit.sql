SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count_if(customer_id IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count_if(order_status IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count_if(order_purchase_timestamp IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count_if(order_approved_at IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count_if(order_delivered_carrier_date IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count_if(order_delivered_customer_date IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count_if(order_estimated_delivery_date IS NULL) AS null_count, count(*) AS total_rows, CAST(8 AS BIGINT) AS column_count FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count_if(customer_id IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count_if(customer_unique_id IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count_if(customer_zip_code_prefix IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count_if(customer_city IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count_if(customer_state IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count_if(order_item_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count_if(seller_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count_if(shipping_limit_date IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count_if(price IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count_if(freight_value IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count_if(payment_sequential IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count_if(payment_type IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count_if(payment_installments IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count_if(payment_value IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count_if(review_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count_if(review_score IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count_if(review_comment_title IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count_if(review_comment_message IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count_if(review_creation_date IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count_if(review_answer_timestamp IS NULL) AS null_count, count(*) AS total_rows, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count_if(product_category_name IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count_if(product_name_lenght IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count_if(product_description_lenght IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count_if(product_photos_qty IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count_if(product_weight_g IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count_if(product_length_cm IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count_if(product_height_cm IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count_if(product_width_cm IS NULL) AS null_count, count(*) AS total_rows, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count_if(seller_id IS NULL) AS null_count, count(*) AS total_rows, CAST(4 AS BIGINT) AS column_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count_if(seller_zip_code_prefix IS NULL) AS null_count, count(*) AS total_rows, CAST(4 AS BIGINT) AS column_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count_if(seller_city IS NULL) AS null_count, count(*) AS total_rows, CAST(4 AS BIGINT) AS column_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count_if(seller_state IS NULL) AS null_count, count(*) AS total_rows, CAST(4 AS BIGINT) AS column_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count_if(geolocation_zip_code_prefix IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count_if(geolocation_lat IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count_if(geolocation_lng IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count_if(geolocation_city IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count_if(geolocation_state IS NULL) AS null_count, count(*) AS total_rows, CAST(5 AS BIGINT) AS column_count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count_if(product_category_name IS NULL) AS null_count, count(*) AS total_rows, CAST(2 AS BIGINT) AS column_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count_if(product_category_name_english IS NULL) AS null_count, count(*) AS total_rows, CAST(2 AS BIGINT) AS column_count FROM category_translation
