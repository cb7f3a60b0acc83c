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
), nps_by_category AS (
  SELECT category_english AS category, count(review_id) AS review_rows,
         CAST((CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(review_score) AS HUGEINT) AS HUGEINT)) + (count(review_score))) // (2 * CAST(count(review_score) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_score,
         CAST((CASE WHEN (count(review_id)) = 0 THEN NULL ELSE sign(CAST(1000 * (count_if(review_score = 5) - count_if(review_score <= 2)) AS HUGEINT)) * ((2 * abs(CAST(1000 * (count_if(review_score = 5) - count_if(review_score <= 2)) AS HUGEINT)) + (count(review_id))) // (2 * CAST(count(review_id) AS HUGEINT))) END) AS DOUBLE) / 10 AS nps
  FROM base WHERE review_score IS NOT NULL AND category_english IS NOT NULL
  GROUP BY 1 HAVING count(review_id) >= 50
)
SELECT category, avg_score,
       CASE WHEN avg_score < 3 THEN 'poor' WHEN avg_score < 4 THEN 'fair' ELSE 'good' END AS score_band,
       nps,
       CASE WHEN nps < 0 THEN 'critical' WHEN nps < 50 THEN 'fair' ELSE 'excellent' END AS nps_band
FROM nps_by_category
