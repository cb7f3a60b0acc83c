, ops AS (
  SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid_cents, max(payment_installments) AS max_installments,
         string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
  FROM s_payments GROUP BY order_id
), basket AS (
  SELECT ops.* FROM ops JOIN s_orders o ON o.order_id = ops.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
)
SELECT CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(paid_cents) AS HUGEINT)) * ((2 * abs(CAST(sum(paid_cents) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_basket FROM basket
