SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type,
       CAST(sum(CAST(p.payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS paid_value, count(DISTINCT p.order_id) AS order_count
FROM s_payments p JOIN s_orders o ON o.order_id = p.order_id GROUP BY 1, 2
