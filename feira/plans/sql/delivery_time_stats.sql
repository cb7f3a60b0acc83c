, d AS (SELECT transit_days AS x FROM s_orders WHERE order_status = 'delivered' AND transit_days IS NOT NULL)
SELECT count(x) AS count, CAST(sum(x) AS DOUBLE) / count(x) AS mean_days,
       CASE WHEN count(x) >= 2 THEN sqrt(CAST(CAST(count(x) AS HUGEINT) * sum(CAST(x AS HUGEINT) * x) - CAST(sum(x) AS HUGEINT) * sum(x) AS DOUBLE) / CAST(CAST(count(x) AS HUGEINT) * (count(x) - 1) AS DOUBLE)) END AS stddev_days,
       min(x) AS min_days, max(x) AS max_days, CAST((CASE WHEN (count(x)) = 0 THEN NULL ELSE sign(CAST(100 * CAST(sum(x) AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(100 * CAST(sum(x) AS HUGEINT) AS HUGEINT)) + (count(x))) // (2 * CAST(count(x) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_transit_days
FROM d
