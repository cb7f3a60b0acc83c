SELECT payment_type, CAST((CASE WHEN (count(payment_installments)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(payment_installments) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(payment_installments) AS HUGEINT) AS HUGEINT)) + (count(payment_installments))) // (2 * CAST(count(payment_installments) AS HUGEINT))) END) AS DOUBLE) / 100 AS mean_installments,
       count(*) AS transaction_count
FROM s_payments GROUP BY payment_type ORDER BY transaction_count DESC
