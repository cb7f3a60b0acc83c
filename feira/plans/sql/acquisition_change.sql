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
), monthly_acquisition AS (
  SELECT strftime(first_ts, '%Y-%m') AS month, count(customer_unique_id) AS new_customers FROM (
    SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts FROM base GROUP BY 1
  ) GROUP BY 1
)
SELECT month, new_customers,
       100 * (CAST(new_customers AS DOUBLE) / lag(new_customers) OVER (ORDER BY month) - 1) AS change_pct
FROM monthly_acquisition ORDER BY month
