SELECT seller_count, count(*) AS order_count FROM (SELECT order_id, count(DISTINCT seller_id) AS seller_count FROM s_items GROUP BY 1)
GROUP BY 1 ORDER BY 1
