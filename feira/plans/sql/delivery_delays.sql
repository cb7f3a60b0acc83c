SELECT order_id, transit_days FROM s_orders WHERE order_status = 'delivered'
