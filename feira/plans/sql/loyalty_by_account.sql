SELECT order_count, count(*) AS customer_count FROM (
  SELECT customer_id, count(*) AS order_count FROM s_orders WHERE order_status = 'delivered' GROUP BY customer_id
) GROUP BY order_count ORDER BY order_count
