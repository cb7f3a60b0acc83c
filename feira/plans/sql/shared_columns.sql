SELECT column_name, count(*) AS table_count, list(table_name ORDER BY table_name) AS tables
FROM information_schema.columns WHERE table_name IN ('shop_orders', 'customers', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers', 'geolocation', 'category_translation')
GROUP BY column_name ORDER BY column_name
