, delivered AS (
  SELECT o.order_id, c.customer_state AS state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
  FROM s_orders o LEFT JOIN s_customers c ON c.customer_id = o.customer_id WHERE o.order_status = 'delivered'
), lines AS (
  SELECT i.order_id, CAST(i.price AS DECIMAL(18, 2)) AS price, t.product_category_name_english AS category
  FROM s_items i LEFT JOIN s_products p ON p.product_id = i.product_id
  LEFT JOIN s_translation t ON t.product_category_name = p.product_category_name
), members AS (
  SELECT DISTINCT 'category' AS dimension, l.category AS value, d.order_id FROM delivered d JOIN lines l ON l.order_id = d.order_id
  UNION ALL SELECT 'state', state, order_id FROM delivered UNION ALL SELECT 'month', month, order_id FROM delivered
), orders_and_scores AS (
  SELECT dimension, value, count(DISTINCT m.order_id) AS order_count, round(avg(r.review_score), 2) AS avg_score
  FROM members m LEFT JOIN s_reviews r ON r.order_id = m.order_id GROUP BY 1, 2
), revenues AS (
  SELECT dimension, value, sum(price) AS revenue FROM members m JOIN lines l ON l.order_id = m.order_id
   AND (m.dimension <> 'category' OR m.value IS NOT DISTINCT FROM l.category) GROUP BY 1, 2
)
SELECT a.dimension, a.value, order_count, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue, avg_score
FROM orders_and_scores a LEFT JOIN revenues b ON a.dimension = b.dimension AND a.value IS NOT DISTINCT FROM b.value
