, per_order AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state, c.customer_city,
         coalesce((SELECT sum(CAST(round(i.price * 100) AS BIGINT)) FROM s_items i WHERE i.order_id = o.order_id), 0) AS pc
  FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
)
SELECT customer_state, customer_city, CAST(sum(pc) AS DOUBLE) / 100 AS revenue_total, count(DISTINCT order_id) AS order_count,
       CAST((CASE WHEN (count(DISTINCT order_id)) = 0 THEN NULL ELSE sign(CAST(sum(pc) AS HUGEINT)) * ((2 * abs(CAST(sum(pc) AS HUGEINT)) + (count(DISTINCT order_id))) // (2 * CAST(count(DISTINCT order_id) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_order_value
FROM per_order GROUP BY 1, 2
