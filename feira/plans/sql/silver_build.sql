SELECT 'orders' AS table_name, (SELECT count(*) FROM s_orders) AS row_count
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM s_customers) AS row_count
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM s_items) AS row_count
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM s_payments) AS row_count
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM s_reviews) AS row_count
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM s_products) AS row_count
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM s_sellers) AS row_count
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM s_geolocation) AS row_count
UNION ALL
SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM s_translation) AS row_count
