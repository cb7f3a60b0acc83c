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
), top_categories AS (
  SELECT category_english AS category, count(*) AS order_rows, CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS revenue, CAST((CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) + (count(review_score))) // (2 * CAST(count(review_score) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_score FROM base WHERE category_english IS NOT NULL GROUP BY 1
)
SELECT category, avg_score,
       CASE WHEN avg_score < 3 THEN 'poor' WHEN avg_score < 4 THEN 'fair' WHEN avg_score IS NOT NULL THEN 'good' END AS score_band
FROM top_categories
