-- uses: calls, nearest_stations
SELECT call_id, row_id, station_id, distance_km FROM calls JOIN nearest_stations USING (lat, lon)
