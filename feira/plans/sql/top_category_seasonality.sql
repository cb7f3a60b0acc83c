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
), category_seasonality AS (
  SELECT category_english AS category, CAST(month(order_purchase_timestamp) AS INTEGER) AS month_of_year, count(*) AS order_rows
  FROM base WHERE category_english IS NOT NULL GROUP BY 1, 2
), top5 AS (
  SELECT category_english AS category FROM base GROUP BY 1 ORDER BY count(*) DESC, category ASC NULLS FIRST LIMIT 5
)
SELECT * FROM category_seasonality WHERE category IN (SELECT category FROM top5 WHERE category IS NOT NULL)
ORDER BY category, month_of_year
