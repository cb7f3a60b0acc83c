SELECT payment_rows, count(*) AS order_count FROM (SELECT order_id, count(*) AS payment_rows FROM s_payments GROUP BY 1)
GROUP BY 1 ORDER BY 1
