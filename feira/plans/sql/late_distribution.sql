SELECT days_past_estimate AS delay_days, count(*) AS order_count
FROM s_orders WHERE order_status = 'delivered' AND CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END = 1 GROUP BY 1 ORDER BY 1 NULLS FIRST
