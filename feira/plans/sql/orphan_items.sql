SELECT 'order' AS check, count(*) AS orphan_lines FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = i.order_id)
UNION ALL
SELECT 'product' AS check, count(*) AS orphan_lines FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = i.product_id)
UNION ALL
SELECT 'seller' AS check, count(*) AS orphan_lines FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers x WHERE x.seller_id = i.seller_id)
