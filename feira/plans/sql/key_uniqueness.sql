SELECT 'shop_orders' AS table_name, 'order_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, count(*) AS c FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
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
SELECT 'order_reviews' AS table_name, 'order_id' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, count_if(c > 1) AS duplicated_keys, CAST(coalesce(sum(c), 0) AS BIGINT) - count(*) AS surplus_rows FROM (SELECT order_id, count(*) AS c FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)
