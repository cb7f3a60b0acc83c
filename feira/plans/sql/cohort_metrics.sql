, per_order AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state, c.customer_city,
         coalesce((SELECT sum(CAST(round(i.price * 100) AS BIGINT)) FROM s_items i WHERE i.order_id = o.order_id), 0) AS pc
  FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
), people AS (
  SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts, count(DISTINCT order_id) AS n, sum(pc) AS v
  FROM per_order GROUP BY 1
)
SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size, CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(count_if(n >= 2) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(count_if(n >= 2) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS second_purchase_pct,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(v) AS HUGEINT)) * ((2 * abs(CAST(sum(v) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_lifetime_revenue
FROM people GROUP BY 1 ORDER BY 1
