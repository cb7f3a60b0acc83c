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
), state_rows AS (
  SELECT customer_state, count(*) AS state_rows FROM base WHERE customer_state IS NOT NULL GROUP BY 1
), category_penetration AS (
  SELECT b.customer_state, b.category_english AS category, count(*) AS order_rows, any_value(s.state_rows) AS state_rows,
         CAST((CASE WHEN (any_value(s.state_rows)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count(*) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count(*) AS HUGEINT) AS HUGEINT)) + (any_value(s.state_rows))) // (2 * CAST(any_value(s.state_rows) AS HUGEINT))) END) AS DOUBLE) / 100 AS share_pct
  FROM base b JOIN state_rows s ON s.customer_state = b.customer_state
  WHERE b.category_english IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM category_penetration
