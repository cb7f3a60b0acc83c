, ranked AS (SELECT price, row_number() OVER (ORDER BY price) AS rn FROM s_items),
cut AS (SELECT price AS p FROM ranked WHERE rn = (SELECT (count(*) * 99 + 99) // 100 FROM s_items))
SELECT i.* FROM s_items i, cut WHERE i.price <= cut.p
