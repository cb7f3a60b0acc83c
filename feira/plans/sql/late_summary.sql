SELECT count(*) AS total_delivered, sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END) AS late_count, count(*) - sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END) AS on_time_count,
       CAST((CASE WHEN (count(days_past_estimate)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(days_past_estimate) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(days_past_estimate) AS HUGEINT) AS HUGEINT)) + (count(days_past_estimate))) // (2 * CAST(count(days_past_estimate) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_delay_days,
       CAST((CASE WHEN (count(CASE WHEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 THEN days_past_estimate END)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(CASE WHEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 THEN days_past_estimate END) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(CASE WHEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 THEN days_past_estimate END) AS HUGEINT) AS HUGEINT)) + (count(CASE WHEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 THEN days_past_estimate END))) // (2 * CAST(count(CASE WHEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 THEN days_past_estimate END) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_delay_days_late_only,
       max(days_past_estimate) AS max_delay_days
FROM s_orders WHERE order_status = 'delivered'
