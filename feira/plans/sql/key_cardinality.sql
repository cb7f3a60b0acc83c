SELECT 'order_id' AS key_name, 'shop_orders' AS table_name, count(DISTINCT order_id) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'order_id' AS key_name, 'order_items' AS table_name, count(DISTINCT order_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_id' AS key_name, 'order_payments' AS table_name, count(DISTINCT order_id) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_id' AS key_name, 'order_reviews' AS table_name, count(DISTINCT order_id) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'product_id' AS key_name, 'products' AS table_name, count(DISTINCT product_id) AS distinct_count FROM products
UNION ALL
SELECT 'product_id' AS key_name, 'order_items' AS table_name, count(DISTINCT product_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'seller_id' AS key_name, 'sellers' AS table_name, count(DISTINCT seller_id) AS distinct_count FROM sellers
UNION ALL
SELECT 'seller_id' AS key_name, 'order_items' AS table_name, count(DISTINCT seller_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'customer_id' AS key_name, 'customers' AS table_name, count(DISTINCT customer_id) AS distinct_count FROM customers
UNION ALL
SELECT 'customer_id' AS key_name, 'shop_orders' AS table_name, count(DISTINCT customer_id) AS distinct_count FROM shop_orders
