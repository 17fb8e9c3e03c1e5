-- uses: ingested_stations, ingested_status, ingested_weather
SELECT table_name, batch_id, pos, system_id, station_id, name, lat, lon, capacity, num_bikes_available,
       num_docks_available, last_reported, temperature, precipitation, wind_speed, clouds, timestamp
FROM (
    SELECT 'stations_info' AS table_name, * FROM ingested_stations
    UNION ALL BY NAME SELECT 'stations_status' AS table_name, * FROM ingested_status
    UNION ALL BY NAME SELECT 'weather_data' AS table_name, 0 AS pos, * FROM ingested_weather
)
