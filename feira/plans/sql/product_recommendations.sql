, held AS (SELECT DISTINCT order_id, product_id FROM s_items),
together AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, recommended_product_id) AS rank FROM together
), orders_of AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT product_id, CAST(rank AS INTEGER) AS rank, recommended_product_id, orders_together,
       CAST(round(100 * CAST(orders_together AS DECIMAL(18, 0)) / n, 2) AS DOUBLE) AS confidence_pct
FROM ranked JOIN orders_of USING (product_id) WHERE rank <= 10
