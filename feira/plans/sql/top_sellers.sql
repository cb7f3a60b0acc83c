SELECT s.seller_id, s.seller_city, s.seller_state, CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue, count(*) AS items_sold,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_price
FROM s_items i JOIN s_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
JOIN s_sellers s ON s.seller_id = i.seller_id
GROUP BY s.seller_id, s.seller_city, s.seller_state ORDER BY revenue DESC NULLS LAST
