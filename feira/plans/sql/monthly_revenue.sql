, revenue_lines AS (
  SELECT o.segment, i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_purchase_timestamp
  FROM s_items i JOIN (SELECT *, CASE WHEN order_status = 'delivered' THEN 'delivered' WHEN order_status IN ('created', 'approved', 'processing', 'invoiced', 'shipped') THEN 'in_transit' WHEN order_status IN ('canceled', 'unavailable') THEN 'excluded' END AS segment FROM s_orders) o ON o.order_id = i.order_id
  WHERE o.segment IS NOT NULL
), monthly_revenue AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 AS product_revenue,
         CAST(sum(CAST(round(freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS freight_total,
         CAST(sum(CAST(round(price * 100) AS BIGINT)) + sum(CAST(round(freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue
  FROM revenue_lines WHERE segment = 'delivered' GROUP BY 1
)
SELECT * FROM monthly_revenue ORDER BY month
