, t AS (SELECT sum(CAST(round(payment_value * 100) AS BIGINT)) AS total FROM s_payments)
SELECT payment_type, CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_value, count(*) AS transaction_count,
       CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS mean_value,
       CAST((CASE WHEN (any_value(t.total)) = 0 THEN NULL ELSE sign(CAST(10000 * CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(10000 * CAST(sum(CAST(round(payment_value * 100) AS BIGINT)) AS HUGEINT) AS HUGEINT)) + (any_value(t.total))) // (2 * CAST(any_value(t.total) AS HUGEINT))) END) AS DOUBLE) / 100 AS value_share_pct
FROM s_payments, t GROUP BY payment_type ORDER BY total_value DESC NULLS LAST
