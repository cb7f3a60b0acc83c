, completeness AS (SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_id IS NULL) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_id IS NULL) = 0 AS passed FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_id IS NULL) = 0 AS passed FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_id IS NULL) = 0 AS passed FROM order_reviews
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(customer_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(customer_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(customer_id IS NULL) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(customer_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(customer_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(customer_id IS NULL) = 0 AS passed FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(product_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(product_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(product_id IS NULL) = 0 AS passed FROM products
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(product_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(product_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(product_id IS NULL) = 0 AS passed FROM order_items
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(seller_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(seller_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(seller_id IS NULL) = 0 AS passed FROM sellers
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(seller_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(seller_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(seller_id IS NULL) = 0 AS passed FROM order_items
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_purchase_timestamp IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_purchase_timestamp IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_purchase_timestamp IS NULL) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(price IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(price IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(price IS NULL) = 0 AS passed FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(review_score IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(review_score IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(5 AS DOUBLE) AS limit_pct, count_if(review_score IS NULL) * 100 < 5 * count(*) AS passed FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(product_weight_g IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(product_weight_g IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(20 AS DOUBLE) AS limit_pct, count_if(product_weight_g IS NULL) * 100 < 20 * count(*) AS passed FROM products),
validity AS (SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(order_status) AS checked_rows, count_if(order_status IS NOT NULL AND order_status IN ('delivered', 'created', 'approved', 'processing', 'invoiced', 'shipped', 'canceled', 'unavailable')) AS valid_rows, CAST((CASE WHEN (count(order_status)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_status IS NOT NULL AND order_status IN ('delivered', 'created', 'approved', 'processing', 'invoiced', 'shipped', 'canceled', 'unavailable')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_status IS NOT NULL AND order_status IN ('delivered', 'created', 'approved', 'processing', 'invoiced', 'shipped', 'canceled', 'unavailable')) AS HUGEINT) AS HUGEINT)) + (count(order_status))) // (2 * CAST(count(order_status) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM shop_orders
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(payment_type) AS checked_rows, count_if(payment_type IS NOT NULL AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS valid_rows, CAST((CASE WHEN (count(payment_type)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(payment_type IS NOT NULL AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(payment_type IS NOT NULL AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS HUGEINT) AS HUGEINT)) + (count(payment_type))) // (2 * CAST(count(payment_type) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM order_payments
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(customer_state) AS checked_rows, count_if(customer_state IS NOT NULL AND customer_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS valid_rows, CAST((CASE WHEN (count(customer_state)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(customer_state IS NOT NULL AND customer_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(customer_state IS NOT NULL AND customer_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) + (count(customer_state))) // (2 * CAST(count(customer_state) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(seller_state) AS checked_rows, count_if(seller_state IS NOT NULL AND seller_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS valid_rows, CAST((CASE WHEN (count(seller_state)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(seller_state IS NOT NULL AND seller_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(seller_state IS NOT NULL AND seller_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) + (count(seller_state))) // (2 * CAST(count(seller_state) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(geolocation_state) AS checked_rows, count_if(geolocation_state IS NOT NULL AND geolocation_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS valid_rows, CAST((CASE WHEN (count(geolocation_state)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(geolocation_state IS NOT NULL AND geolocation_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(geolocation_state IS NOT NULL AND geolocation_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO', 'AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'DF', 'GO', 'MT', 'MS', 'ES', 'MG', 'RJ', 'SP', 'PR', 'RS', 'SC')) AS HUGEINT) AS HUGEINT)) + (count(geolocation_state))) // (2 * CAST(count(geolocation_state) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM geolocation
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(customer_zip_code_prefix) AS checked_rows, count_if(customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix BETWEEN 1 AND 99999) AS valid_rows, CAST((CASE WHEN (count(customer_zip_code_prefix)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) + (count(customer_zip_code_prefix))) // (2 * CAST(count(customer_zip_code_prefix) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(seller_zip_code_prefix) AS checked_rows, count_if(seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix BETWEEN 1 AND 99999) AS valid_rows, CAST((CASE WHEN (count(seller_zip_code_prefix)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) + (count(seller_zip_code_prefix))) // (2 * CAST(count(seller_zip_code_prefix) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(geolocation_zip_code_prefix) AS checked_rows, count_if(geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix BETWEEN 1 AND 99999) AS valid_rows, CAST((CASE WHEN (count(geolocation_zip_code_prefix)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix BETWEEN 1 AND 99999) AS HUGEINT) AS HUGEINT)) + (count(geolocation_zip_code_prefix))) // (2 * CAST(count(geolocation_zip_code_prefix) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM geolocation
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(price) AS checked_rows, count_if(price IS NOT NULL AND price > 0 AND price < 10000) AS valid_rows, CAST((CASE WHEN (count(price)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(price IS NOT NULL AND price > 0 AND price < 10000) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(price IS NOT NULL AND price > 0 AND price < 10000) AS HUGEINT) AS HUGEINT)) + (count(price))) // (2 * CAST(count(price) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(freight_value) AS checked_rows, count_if(freight_value IS NOT NULL AND freight_value >= 0 AND freight_value < 500) AS valid_rows, CAST((CASE WHEN (count(freight_value)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(freight_value IS NOT NULL AND freight_value >= 0 AND freight_value < 500) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(freight_value IS NOT NULL AND freight_value >= 0 AND freight_value < 500) AS HUGEINT) AS HUGEINT)) + (count(freight_value))) // (2 * CAST(count(freight_value) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(product_weight_g) AS checked_rows, count_if(product_weight_g IS NOT NULL AND product_weight_g > 0 AND product_weight_g < 150000) AS valid_rows, CAST((CASE WHEN (count(product_weight_g)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(product_weight_g IS NOT NULL AND product_weight_g > 0 AND product_weight_g < 150000) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(product_weight_g IS NOT NULL AND product_weight_g > 0 AND product_weight_g < 150000) AS HUGEINT) AS HUGEINT)) + (count(product_weight_g))) // (2 * CAST(count(product_weight_g) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM products
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(payment_value) AS checked_rows, count_if(payment_value IS NOT NULL AND payment_value > 0) AS valid_rows, CAST((CASE WHEN (count(payment_value)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(payment_value IS NOT NULL AND payment_value > 0) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(payment_value IS NOT NULL AND payment_value > 0) AS HUGEINT) AS HUGEINT)) + (count(payment_value))) // (2 * CAST(count(payment_value) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(review_score) AS checked_rows, count_if(review_score IS NOT NULL AND review_score IN ('1', '2', '3', '4', '5')) AS valid_rows, CAST((CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(review_score IS NOT NULL AND review_score IN ('1', '2', '3', '4', '5')) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(review_score IS NOT NULL AND review_score IN ('1', '2', '3', '4', '5')) AS HUGEINT) AS HUGEINT)) + (count(review_score))) // (2 * CAST(count(review_score) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(geolocation_lat) AS checked_rows, count_if(geolocation_lat IS NOT NULL AND geolocation_lat BETWEEN -33.7 AND 5.2) AS valid_rows, CAST((CASE WHEN (count(geolocation_lat)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(geolocation_lat IS NOT NULL AND geolocation_lat BETWEEN -33.7 AND 5.2) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(geolocation_lat IS NOT NULL AND geolocation_lat BETWEEN -33.7 AND 5.2) AS HUGEINT) AS HUGEINT)) + (count(geolocation_lat))) // (2 * CAST(count(geolocation_lat) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(geolocation_lng) AS checked_rows, count_if(geolocation_lng IS NOT NULL AND geolocation_lng BETWEEN -73.9 AND -34.8) AS valid_rows, CAST((CASE WHEN (count(geolocation_lng)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(geolocation_lng IS NOT NULL AND geolocation_lng BETWEEN -73.9 AND -34.8) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(geolocation_lng IS NOT NULL AND geolocation_lng BETWEEN -73.9 AND -34.8) AS HUGEINT) AS HUGEINT)) + (count(geolocation_lng))) // (2 * CAST(count(geolocation_lng) AS HUGEINT))) END) AS DOUBLE) / 100 AS valid_pct FROM geolocation),
integrity AS (SELECT 'order_items.product_id>products' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(99 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) * 100 > 99 * count(*) AS passed FROM order_items c WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id>sellers' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(99 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) * 100 > 99 * count(*) AS passed FROM order_items c WHERE c.seller_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id>customers' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(100 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) >= count(*) AS passed FROM shop_orders c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id>shop_orders' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(100 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) >= count(*) AS passed FROM order_payments c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'products.product_category_name>category_translation' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(NULL AS DOUBLE) AS limit_pct, CAST(NULL AS BOOLEAN) AS passed FROM products c WHERE c.product_category_name IS NOT NULL),
uniqueness AS (SELECT 'shop_orders' AS table_name, 'order_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, count(*) AS c FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT customer_id, count(*) AS c FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT product_id, count(*) AS c FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT seller_id, count(*) AS c FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, order_item_id, count(*) AS c FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id)
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, payment_sequential, count(*) AS c FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential)
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT review_id, count(*) AS c FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id)
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, count(*) AS c FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id))
SELECT 'completeness' AS "check", table_name, column_name, null_pct AS metric_pct, passed FROM completeness
UNION ALL
SELECT 'validity', table_name, column_name, valid_pct, CAST(NULL AS BOOLEAN) FROM validity
UNION ALL
SELECT 'integrity', split_part(relation, '.', 1), relation, match_pct, passed FROM integrity
UNION ALL
SELECT 'uniqueness', table_name, key_name, CAST((CASE WHEN (rows) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(surplus_rows AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(surplus_rows AS HUGEINT) AS HUGEINT)) + (rows)) // (2 * CAST(rows AS HUGEINT))) END) AS DOUBLE) / 100, surplus_rows = 0 FROM uniqueness
