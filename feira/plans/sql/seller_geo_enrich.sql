, z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1)
SELECT s.seller_id, s.seller_zip_code_prefix, z.lat, z.lng FROM s_sellers s LEFT JOIN z ON z.zip = s.seller_zip_code_prefix
