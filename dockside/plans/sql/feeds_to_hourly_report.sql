-- uses: ingested_stations, ingested_status, ingested_weather
SELECT system_id, (floor(timestamp / 3600) - 24 * floor(timestamp / 86400))::INTEGER AS hour,
       avg((capacity - num_docks_available) / nullif(capacity, 0)) AS avg_utilization,
       avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
       avg(wind_speed) AS avg_wind_speed, avg(clouds) AS avg_clouds, count(*) AS count
FROM ingested_stations
JOIN ingested_status USING (system_id, station_id)
JOIN ingested_weather USING (system_id, lat, lon)
GROUP BY ALL
