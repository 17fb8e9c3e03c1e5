-- uses: calls
SELECT p.lat, p.lon, row_id, station_id, s.lat AS station_lat, s.lon AS station_lon,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS distance_km
FROM (SELECT DISTINCT lat, lon FROM calls WHERE valid_point) p, stations_info s
