SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(order_id IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(0 AS DOUBLE) AS limit_pct, count_if(order_id IS NULL) = 0 AS passed FROM shop_orders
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
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(product_weight_g IS NULL) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(product_weight_g IS NULL) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS null_pct, CAST(20 AS DOUBLE) AS limit_pct, count_if(product_weight_g IS NULL) * 100 < 20 * count(*) AS passed FROM products
