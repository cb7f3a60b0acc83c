SELECT s.seller_id, s.seller_city, s.seller_state, count(*) AS total_orders, count(DISTINCT o.order_id) AS distinct_orders,
       CAST((CASE WHEN (count(o.transit_days)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(o.transit_days) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(o.transit_days) AS HUGEINT) AS HUGEINT)) + (count(o.transit_days))) // (2 * CAST(count(o.transit_days) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_transit_days,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS HUGEINT) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS on_time_rate_pct,
       count(*) - sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS late_orders,
       CAST(sum(CAST(round(i.freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_freight,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(i.freight_value * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(i.freight_value * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_freight
FROM s_orders o JOIN s_items i ON i.order_id = o.order_id JOIN s_sellers s ON s.seller_id = i.seller_id
WHERE o.order_status = 'delivered'
GROUP BY s.seller_id, s.seller_city, s.seller_state ORDER BY total_orders DESC
