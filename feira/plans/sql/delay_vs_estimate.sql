SELECT avg(days_past_estimate) AS avg_delay_days, count_if(days_past_estimate > 0) AS late_deliveries,
       count_if(days_past_estimate <= 0) AS on_time_deliveries
FROM s_orders WHERE order_status = 'delivered'
