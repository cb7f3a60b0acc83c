, ops AS (
  SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid_cents, max(payment_installments) AS max_installments,
         string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
  FROM s_payments GROUP BY order_id
)
SELECT order_id, CAST(paid_cents AS DOUBLE) / 100 AS total_paid, max_installments, payment_types FROM ops
