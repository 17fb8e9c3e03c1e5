-- uses: valid_readings
SELECT lat, lon, temperature, precipitation, wind_speed, clouds, timestamp, reading_id
FROM (SELECT * FROM weather_data UNION ALL BY NAME SELECT * FROM valid_readings)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY reading_id DESC NULLS LAST) = 1
