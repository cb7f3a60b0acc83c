SELECT order_status, count(*) AS order_count FROM s_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
