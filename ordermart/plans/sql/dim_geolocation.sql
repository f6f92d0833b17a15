SELECT zip_code_prefix, city, state, latitude, longitude, source_row_count FROM dim_geolocation
