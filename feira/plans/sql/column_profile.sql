SELECT 'order_item_id' AS column_name, count(x) AS count, CAST(sum(x) AS DOUBLE) / CAST(count(x) * 1 AS DOUBLE) AS mean,
       CASE WHEN count(x) >= 2 THEN sqrt(CAST(CAST(count(x) AS HUGEINT) * sum(CAST(x AS HUGEINT) * x) - CAST(sum(x) AS HUGEINT) * sum(x) AS DOUBLE) / CAST(CAST(count(x) AS HUGEINT) * (count(x) - 1) AS DOUBLE)) END AS stddev,
       CAST(min(x) AS DOUBLE) AS min, CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(order_item_id AS BIGINT) AS x FROM order_items)
UNION ALL
SELECT 'price' AS column_name, count(x) AS count, CAST(sum(x) AS DOUBLE) / CAST(count(x) * 100 AS DOUBLE) AS mean,
       CASE WHEN count(x) >= 2 THEN sqrt(CAST(CAST(count(x) AS HUGEINT) * sum(CAST(x AS HUGEINT) * x) - CAST(sum(x) AS HUGEINT) * sum(x) AS DOUBLE) / CAST(CAST(count(x) AS HUGEINT) * (count(x) - 1) AS DOUBLE)) / 100 END AS stddev,
       CAST(min(x) AS DOUBLE) / 100 AS min, CAST(max(x) AS DOUBLE) / 100 AS max
FROM (SELECT CAST(round(price * 100) AS BIGINT) AS x FROM order_items)
UNION ALL
SELECT 'freight_value' AS column_name, count(x) AS count, CAST(sum(x) AS DOUBLE) / CAST(count(x) * 100 AS DOUBLE) AS mean,
       CASE WHEN count(x) >= 2 THEN sqrt(CAST(CAST(count(x) AS HUGEINT) * sum(CAST(x AS HUGEINT) * x) - CAST(sum(x) AS HUGEINT) * sum(x) AS DOUBLE) / CAST(CAST(count(x) AS HUGEINT) * (count(x) - 1) AS DOUBLE)) / 100 END AS stddev,
       CAST(min(x) AS DOUBLE) / 100 AS min, CAST(max(x) AS DOUBLE) / 100 AS max
FROM (SELECT CAST(round(freight_value * 100) AS BIGINT) AS x FROM order_items)
