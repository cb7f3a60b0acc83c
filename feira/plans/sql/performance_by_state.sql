SELECT c.customer_state, count(*) AS total_orders, CAST((CASE WHEN (count(o.transit_days)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(o.transit_days) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(o.transit_days) AS HUGEINT) AS HUGEINT)) + (count(o.transit_days))) // (2 * CAST(count(o.transit_days) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_transit_days,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS on_time_rate_pct, count(*) - sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS late_orders
FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state ORDER BY avg_transit_days ASC NULLS FIRST
