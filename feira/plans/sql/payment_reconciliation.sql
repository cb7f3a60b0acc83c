, i AS (SELECT order_id, sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)) AS ic FROM s_items GROUP BY 1),
p AS (SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS pc FROM s_payments GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.ic AS DOUBLE) / 100 AS items_total, CAST(p.pc AS DOUBLE) / 100 AS payments_total,
       CAST(p.pc - i.ic AS DOUBLE) / 100 AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
WHERE i.ic IS NULL OR p.pc IS NULL OR abs(p.pc - i.ic) > 1
