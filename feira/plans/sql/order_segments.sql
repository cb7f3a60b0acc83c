SELECT order_id, order_status, CASE WHEN order_status = 'delivered' THEN 'delivered' WHEN order_status IN ('created', 'approved', 'processing', 'invoiced', 'shipped') THEN 'in_transit' WHEN order_status IN ('canceled', 'unavailable') THEN 'excluded' END AS segment FROM s_orders
