SELECT 'orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS row_count
UNION ALL
SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM category_translation) AS row_count
