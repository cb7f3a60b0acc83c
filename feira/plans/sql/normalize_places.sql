SELECT 'customer' AS entity, customer_id AS id, lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS zip_code, lower(strip_accents(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))) AS city, upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS state FROM customers
UNION ALL
SELECT 'seller' AS entity, seller_id AS id, lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0') AS zip_code, lower(strip_accents(regexp_replace(seller_city, '^\s+|\s+$', '', 'g'))) AS city, upper(regexp_replace(seller_state, '^\s+|\s+$', '', 'g')) AS state FROM sellers
