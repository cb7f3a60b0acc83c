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
loyalty AS (SELECT order_count, count(customer_unique_id) AS customer_count FROM per_person GROUP BY 1), seg AS (
  SELECT CASE WHEN order_count = 1 THEN '1' WHEN order_count <= 3 THEN '2-3' ELSE '4+' END AS segment,
         sum(customer_count) AS customer_count
  FROM loyalty GROUP BY 1 HAVING sum(customer_count) > 0
)
SELECT segment, CAST(customer_count AS BIGINT) AS customer_count,
       CAST((CASE WHEN ((SELECT sum(customer_count) FROM seg)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(customer_count AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(customer_count AS HUGEINT) AS HUGEINT)) + ((SELECT sum(customer_count) FROM seg))) // (2 * CAST((SELECT sum(customer_count) FROM seg) AS HUGEINT))) END) AS DOUBLE) / 100 AS share_pct
FROM seg ORDER BY segment
