SELECT 'no_weather' AS problem, station_id, lat, lon, 1::BIGINT AS row_count
FROM stations_info ANTI JOIN weather_data USING (lat, lon)
UNION ALL
SELECT 'no_station', NULL, lat, lon, 1 FROM weather_data ANTI JOIN stations_info USING (lat, lon)
UNION ALL
SELECT 'no_status', station_id, NULL, NULL, count(*)
FROM stations_info ANTI JOIN stations_status USING (station_id) GROUP BY station_id
UNION ALL
SELECT 'no_info', station_id, NULL, NULL, count(*)
FROM stations_status ANTI JOIN stations_info USING (station_id) GROUP BY station_id
UNION ALL
SELECT 'multiplied', station_id, NULL, NULL, count(*)
FROM stations_info JOIN stations_status USING (station_id) GROUP BY station_id HAVING count(*) > 1
