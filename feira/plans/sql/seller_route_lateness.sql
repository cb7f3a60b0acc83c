SELECT s.seller_state, c.customer_state, count(*) AS delivered_lines,
       round(100.0 * sum(CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1 ELSE 0 END) / count(*), 2) AS on_time_rate_pct,
       round(CAST(sum(o.transit_days) AS DOUBLE) / count(o.transit_days), 2) AS avg_transit_days
FROM s_items i JOIN s_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
JOIN s_sellers s ON s.seller_id = i.seller_id JOIN s_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
