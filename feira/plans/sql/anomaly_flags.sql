SELECT o.order_id,
       CASE WHEN o.order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN EXISTS (SELECT 1 FROM s_items i WHERE i.order_id = o.order_id AND i.price > 9000) THEN 1 ELSE 0 END AS high_price,
       CASE WHEN o.order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM s_reviews r WHERE r.order_id = o.order_id) THEN 1 ELSE 0 END
         AS delivered_without_review,
       CASE WHEN EXISTS (
         SELECT 1 FROM s_items i JOIN s_products p ON p.product_id = i.product_id
         WHERE i.order_id = o.order_id AND (coalesce(p.product_weight_g, 0) = 0 OR coalesce(p.product_length_cm, 0) = 0
               OR coalesce(p.product_height_cm, 0) = 0 OR coalesce(p.product_width_cm, 0) = 0)) THEN 1 ELSE 0 END AS missing_dimensions,
       CASE WHEN o.transit_days > 60 THEN 1 ELSE 0 END AS long_delivery,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN 1 ELSE 0 END AS null_delivery_date
FROM s_orders o
