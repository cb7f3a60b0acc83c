SELECT * FROM s_geolocation
