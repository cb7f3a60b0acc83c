, order_categories AS (
  SELECT DISTINCT i.order_id, tr.product_category_name_english AS category
  FROM s_items i JOIN s_products p ON p.product_id = i.product_id
  JOIN s_translation tr ON tr.product_category_name = p.product_category_name
), category_affinity AS (
  SELECT a.category AS category_1, b.category AS category_2, count(*) AS orders_together
  FROM order_categories a JOIN order_categories b ON a.order_id = b.order_id AND a.category < b.category
  GROUP BY 1, 2
), st AS (
  SELECT min(orders_together) AS lo0, max(orders_together) AS hi0 FROM category_affinity
), frame AS (
  SELECT lo0, hi0,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE CAST(lo0 AS DOUBLE) END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE CAST(hi0 AS DOUBLE) END AS hi,
         (SELECT avg(orders_together) FROM (SELECT orders_together FROM category_affinity ORDER BY orders_together DESC LIMIT 15)) AS top15_mean
  FROM st WHERE lo0 IS NOT NULL
), binned AS (
  SELECT CASE WHEN f.hi0 = f.lo0 THEN 16 ELSE least((a.orders_together - f.lo0) * 30 // (f.hi0 - f.lo0), 29) + 1 END AS bin,
         count(*) AS c
  FROM category_affinity a, frame f GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, f.lo + (f.hi - f.lo) * (b.bin - 1) / 30 AS lower_edge,
       f.lo + (f.hi - f.lo) * b.bin / 30 AS upper_edge, CAST(coalesce(n.c, 0) AS BIGINT) AS pair_count, f.top15_mean
FROM frame f, (SELECT unnest(range(1, 31)) AS bin) b LEFT JOIN binned n ON n.bin = b.bin
ORDER BY 1
