SELECT * FROM (
  SELECT order_id, count(*) AS item_rows, min(order_item_id) AS min_item, max(order_item_id) AS max_item,
         count(DISTINCT order_item_id) AS distinct_items
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
) WHERE NOT coalesce(min_item = 1 AND max_item = item_rows AND distinct_items = item_rows, false)
