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
), monthly_trend AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_rows, CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS revenue, CAST((CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) + (count(review_score))) // (2 * CAST(count(review_score) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_score FROM base GROUP BY 1), monthly_acquisition AS (
  SELECT strftime(first_ts, '%Y-%m') AS month, count(customer_unique_id) AS new_customers FROM (
    SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts FROM base GROUP BY 1
  ) GROUP BY 1
)
SELECT (SELECT max(month) FROM monthly_trend) AS last_month,
       (SELECT revenue FROM monthly_trend ORDER BY month DESC LIMIT 1) AS last_revenue,
       (SELECT avg_score FROM monthly_trend ORDER BY month DESC LIMIT 1) AS last_avg_score,
       (SELECT order_rows FROM monthly_trend ORDER BY month DESC LIMIT 1) AS last_order_rows,
       (SELECT max(month) FROM monthly_acquisition) AS last_acquisition_month,
       (SELECT new_customers FROM monthly_acquisition ORDER BY month DESC LIMIT 1) AS last_new_customers,
       (SELECT CAST(sum(new_customers) // count(*) AS BIGINT) FROM monthly_acquisition) AS mean_new_customers
