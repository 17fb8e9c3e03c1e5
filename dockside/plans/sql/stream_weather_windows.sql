-- uses: valid_readings
SELECT system_id, window_start, count(*) AS readings, avg(temperature) AS avg_temperature,
       max(precipitation) AS max_precipitation, max(wind_speed) AS max_wind_speed, avg(clouds) AS avg_clouds
FROM (SELECT *, (floor(timestamp / 3600)::BIGINT - unnest([0, 1, 2])) * 3600 AS window_start FROM valid_readings)
GROUP BY ALL
