SELECT row_id, station_id, s.lat = w.lat AND s.lon = w.lon AS own,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(w.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - s.lon) / 2), 2)))) AS distance_km,
       w.lat AS weather_lat, w.lon AS weather_lon, temperature, precipitation, wind_speed, clouds
FROM stations_info s, weather_data w
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_km, w.lat, w.lon) = 1
