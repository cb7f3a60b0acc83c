, pay AS (SELECT order_id, count(*) AS n FROM s_payments GROUP BY 1),
rev AS (
  SELECT order_id, count(*) AS n, sum(review_score) AS ss, count(review_score) AS sn,
         count_if(review_score = 5) AS pr, count_if(review_score <= 2) AS de,
         count_if(review_score IS NOT NULL AND review_id IS NOT NULL) AS sr
  FROM s_reviews GROUP BY 1
)
SELECT o.order_id, c.customer_unique_id, c.customer_state, i.order_item_id, i.product_id,
       tr.product_category_name_english AS category_english, i.price, o.is_late, o.order_purchase_timestamp,
       CAST(coalesce(pay.n, 1) * coalesce(rev.n, 1) AS BIGINT) AS w, CAST(coalesce(pay.n, 1) AS BIGINT) AS pw,
       CAST(coalesce(pay.n, 1) * coalesce(rev.ss, 0) AS BIGINT) AS score_sum_w,
       CAST(coalesce(pay.n, 1) * coalesce(rev.sn, 0) AS BIGINT) AS score_n_w,
       CAST(coalesce(pay.n, 1) * coalesce(rev.pr, 0) AS BIGINT) AS promoters_w,
       CAST(coalesce(pay.n, 1) * coalesce(rev.de, 0) AS BIGINT) AS detractors_w,
       CAST(coalesce(pay.n, 1) * coalesce(rev.sr, 0) AS BIGINT) AS scored_rows_w
FROM s_orders o
LEFT JOIN s_customers c ON c.customer_id = o.customer_id
LEFT JOIN s_items i ON i.order_id = o.order_id
LEFT JOIN s_products pr ON pr.product_id = i.product_id
LEFT JOIN s_translation tr ON tr.product_category_name = pr.product_category_name
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN rev ON rev.order_id = o.order_id
WHERE o.order_status = 'delivered'
