, freight_costs AS (
  SELECT order_id, CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_freight, count(*) AS item_count,
         CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS HUGEINT)) + (count(*))) // (2 * CAST(count(*) AS HUGEINT))) END) AS DOUBLE) / 100 AS avg_freight_per_item
  FROM s_items GROUP BY order_id
)
SELECT * FROM freight_costs
