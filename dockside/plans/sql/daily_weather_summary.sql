-- uses: valid_readings
SELECT system_id, DATE '1970-01-01' + floor(timestamp / 86400)::INTEGER AS day, count(*) AS readings,
       count(DISTINCT (lat, lon)) AS locations, count(*) FILTER (precipitation > 0) AS wet_readings,
       min(temperature) AS min_temperature, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       max(precipitation) AS max_precipitation, max(wind_speed) AS max_wind_speed, avg(clouds) AS avg_clouds
FROM (SELECT * FROM valid_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY lat, lon, timestamp))
GROUP BY ALL
