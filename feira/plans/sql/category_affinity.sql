, order_categories AS (
  SELECT DISTINCT i.order_id, tr.product_category_name_english AS category
  FROM s_items i JOIN s_products p ON p.product_id = i.product_id
  JOIN s_translation tr ON tr.product_category_name = p.product_category_name
), category_affinity AS (
  SELECT a.category AS category_1, b.category AS category_2, count(*) AS orders_together
  FROM order_categories a JOIN order_categories b ON a.order_id = b.order_id AND a.category < b.category
  GROUP BY 1, 2
)
SELECT * FROM category_affinity ORDER BY orders_together DESC, category_1, category_2
