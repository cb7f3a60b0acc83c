SELECT CAST((CASE WHEN (count(r.review_score)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(r.review_score) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(r.review_score) AS HUGEINT) AS HUGEINT)) + (count(r.review_score))) // (2 * CAST(count(r.review_score) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_score, count(r.review_id) AS review_count
FROM s_reviews r JOIN s_orders o ON o.order_id = r.order_id WHERE o.order_status = 'delivered'
