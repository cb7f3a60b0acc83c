, freight_costs AS (
  SELECT order_id, CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_freight, count(*) AS item_count,
         CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_freight_per_item
  FROM s_items GROUP BY order_id
), f AS (SELECT CAST(round(total_freight * 100) AS BIGINT) AS c, total_freight FROM freight_costs)
SELECT count(c) AS count, CAST(sum(c) AS DOUBLE) / (CAST(count(c) AS DOUBLE) * 100.0) AS mean_freight,
       CASE WHEN count(c) >= 2 THEN sqrt(CAST(CAST(count(c) AS HUGEINT) * sum(CAST(c AS HUGEINT) * c) - CAST(sum(c) AS HUGEINT) * sum(c) AS DOUBLE) / CAST(CAST(count(c) AS HUGEINT) * (count(c) - 1) AS DOUBLE)) / 100 END AS stddev_freight,
       min(total_freight) AS min_freight, max(total_freight) AS max_freight,
       CAST((CASE WHEN (count(c)) = 0 THEN NULL ELSE sign(CAST(sum(c) AS HUGEINT)) * ((2 * abs(CAST(sum(c) AS HUGEINT)) + (count(c))) // (2 * CAST(count(c) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_freight_cost
FROM f
