, top AS (
  SELECT order_id FROM s_payments GROUP BY 1 ORDER BY count(*) DESC, order_id ASC NULLS LAST LIMIT 1
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM s_payments WHERE order_id IN (SELECT order_id FROM top) ORDER BY payment_sequential NULLS FIRST
