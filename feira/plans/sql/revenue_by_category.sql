, t AS (SELECT sum(CAST(round(price * 100) AS BIGINT)) AS total FROM s_items)
SELECT coalesce(tr.product_category_name_english, p.product_category_name) AS category,
       CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_value, count(*) AS item_count,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_price,
       CAST((CASE WHEN (any_value(t.total)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS HUGEINT) AS HUGEINT)) + (any_value(t.total))) // (2 * CAST(any_value(t.total) AS HUGEINT))) END) AS DOUBLE) / 100 AS value_share_pct
FROM s_items i LEFT JOIN s_products p ON p.product_id = i.product_id
LEFT JOIN s_translation tr ON tr.product_category_name = p.product_category_name, t
GROUP BY 1 ORDER BY total_value DESC NULLS LAST
