, z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, z.lat, z.lng FROM s_customers c LEFT JOIN z ON z.zip = c.customer_zip_code_prefix
