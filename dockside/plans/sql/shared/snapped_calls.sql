-- uses: calls, nearest_stations
SELECT call_id, temperature, precipitation, wind_speed, clouds, called_at AS timestamp,
       station_lat AS lat, station_lon AS lon
FROM calls JOIN nearest_stations USING (lat, lon)
WHERE valid_metrics
