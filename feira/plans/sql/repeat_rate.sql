, base AS (
  SELECT o.order_id, c.customer_unique_id, c.customer_state, i.order_item_id, i.product_id,
         tr.product_category_name_english AS category_english, i.price, p.payment_sequential, p.payment_value,
         r.review_id, r.review_score, o.is_late, o.order_purchase_timestamp
  FROM s_orders o
  LEFT JOIN s_customers c ON c.customer_id = o.customer_id
  LEFT JOIN s_items i ON i.order_id = o.order_id
  LEFT JOIN s_products pr ON pr.product_id = i.product_id
  LEFT JOIN s_translation tr ON tr.product_category_name = pr.product_category_name
  LEFT JOIN s_payments p ON p.order_id = o.order_id
  LEFT JOIN s_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), per_person AS (SELECT customer_unique_id, count(*) AS order_count FROM base GROUP BY 1),
loyalty AS (SELECT order_count, count(customer_unique_id) AS customer_count FROM per_person GROUP BY 1), r AS (
  SELECT coalesce(sum(CASE WHEN order_count = 1 THEN customer_count END), 0) AS one_time,
         coalesce(sum(CASE WHEN order_count >= 2 THEN customer_count END), 0) AS rep,
         coalesce(sum(customer_count), 0) AS total
  FROM loyalty
)
SELECT CAST(one_time AS BIGINT) AS one_time_customers, CAST((CASE WHEN (total) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(one_time AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(one_time AS HUGEINT) AS HUGEINT)) + (total)) // (2 * CAST(total AS HUGEINT))) END) AS DOUBLE) / 100 AS one_time_pct,
       CAST(rep AS BIGINT) AS repeat_customers, CAST((CASE WHEN (total) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(rep AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(rep AS HUGEINT) AS HUGEINT)) + (total)) // (2 * CAST(total AS HUGEINT))) END) AS DOUBLE) / 100 AS repeat_pct
FROM r
