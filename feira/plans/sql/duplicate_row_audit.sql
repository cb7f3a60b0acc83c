SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicate_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_rows, (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS duplicate_rows
