, states AS (SELECT unnest(['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR',
                            'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO']) AS code
), judged AS (
  SELECT 'shop_orders' AS table_name, order_id AS row_id, [
    CASE WHEN order_status NOT IN ('delivered', 'created', 'approved', 'processing', 'invoiced', 'shipped', 'canceled', 'unavailable')
         THEN 'order_status' END] AS broken FROM shop_orders
  UNION ALL
  SELECT 'order_items', order_id, [CASE WHEN freight_value < 0 OR freight_value >= 500 THEN 'freight_value' END,
    CASE WHEN price <= 0 OR price >= 10000 THEN 'price' END] FROM order_items
  UNION ALL
  SELECT 'order_payments', order_id, [
    CASE WHEN payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') THEN 'payment_type' END,
    CASE WHEN payment_value <= 0 THEN 'payment_value' END] FROM order_payments
  UNION ALL
  SELECT 'order_reviews', review_id, [CASE WHEN review_score NOT IN ('1', '2', '3', '4', '5') THEN 'review_score' END] FROM order_reviews
  UNION ALL
  SELECT 'customers', customer_id, [CASE WHEN customer_state NOT IN (SELECT code FROM states) THEN 'customer_state' END,
    CASE WHEN customer_zip_code_prefix NOT BETWEEN 1 AND 99999 THEN 'customer_zip_code_prefix' END] FROM customers
  UNION ALL
  SELECT 'products', product_id, [CASE WHEN product_weight_g <= 0 OR product_weight_g >= 150000 THEN 'product_weight_g' END] FROM products
  UNION ALL
  SELECT 'sellers', seller_id, [CASE WHEN seller_state NOT IN (SELECT code FROM states) THEN 'seller_state' END,
    CASE WHEN seller_zip_code_prefix NOT BETWEEN 1 AND 99999 THEN 'seller_zip_code_prefix' END] FROM sellers
  UNION ALL
  SELECT 'geolocation', CAST(geolocation_zip_code_prefix AS VARCHAR), [
    CASE WHEN geolocation_lat NOT BETWEEN -33.7 AND 5.2 THEN 'geolocation_lat' END,
    CASE WHEN geolocation_lng NOT BETWEEN -73.9 AND -34.8 THEN 'geolocation_lng' END,
    CASE WHEN geolocation_state NOT IN (SELECT code FROM states) THEN 'geolocation_state' END,
    CASE WHEN geolocation_zip_code_prefix NOT BETWEEN 1 AND 99999 THEN 'geolocation_zip_code_prefix' END] FROM geolocation
)
SELECT table_name, row_id, array_to_string([x FOR x IN broken IF x IS NOT NULL], ',') AS broken_columns
FROM judged WHERE len([x FOR x IN broken IF x IS NOT NULL]) > 0
