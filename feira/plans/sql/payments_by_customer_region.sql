, ops AS (
  SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid_cents, max(payment_installments) AS max_installments,
         string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
  FROM s_payments GROUP BY order_id
), paid AS (SELECT ops.*, o.customer_id FROM ops JOIN s_orders o ON o.order_id = ops.order_id),
t AS (SELECT sum(paid_cents) AS total FROM paid),
by_state AS (
  SELECT c.customer_state, CAST(sum(paid_cents) AS DOUBLE) / 100 AS total_value, count(*) AS order_count,
         CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(paid_cents) AS HUGEINT)) * ((2 * abs(CAST(sum(paid_cents) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_basket,
         CAST((CASE WHEN (any_value(t.total)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(sum(paid_cents) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(sum(paid_cents) AS HUGEINT) AS HUGEINT)) + (any_value(t.total))) // (2 * CAST(any_value(t.total) AS HUGEINT))) END) AS DOUBLE) / 100 AS value_share_pct
  FROM paid JOIN s_customers c ON c.customer_id = paid.customer_id, t
  GROUP BY c.customer_state
)
SELECT CASE
    WHEN customer_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
    WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
    WHEN customer_state IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
    WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
    WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' END AS region, CAST(sum(CAST(round(total_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_value, sum(order_count) AS order_count
FROM by_state GROUP BY 1 ORDER BY total_value DESC NULLS LAST
