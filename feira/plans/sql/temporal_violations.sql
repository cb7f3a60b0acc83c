SELECT count_if(order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
       count_if(order_approved_at < order_purchase_timestamp) AS approved_before_purchase
FROM s_orders
