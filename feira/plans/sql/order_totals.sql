, t AS (SELECT order_id, sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)) AS tc, count(*) AS n FROM s_items GROUP BY 1)
SELECT o.order_id, o.order_status, CAST(t.tc AS DOUBLE) / 100 AS order_total, CAST(coalesce(t.n, 0) AS BIGINT) AS item_count
FROM s_orders o LEFT JOIN t ON t.order_id = o.order_id
