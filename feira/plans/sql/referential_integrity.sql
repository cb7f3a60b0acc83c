SELECT 'order_items.product_id>products' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(99 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) * 100 > 99 * count(*) AS passed FROM order_items c WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id>sellers' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(99 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) * 100 > 99 * count(*) AS passed FROM order_items c WHERE c.seller_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id>customers' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(100 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) >= count(*) AS passed FROM shop_orders c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id>shop_orders' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(100 AS DOUBLE) AS limit_pct, count_if(EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) >= count(*) AS passed FROM order_payments c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'products.product_category_name>category_translation' AS relation, count(*) AS child_rows, count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS matched_rows, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS match_pct, CAST(NULL AS DOUBLE) AS limit_pct, CAST(NULL AS BOOLEAN) AS passed FROM products c WHERE c.product_category_name IS NOT NULL
