SELECT reading_id,
       CASE WHEN temperature IS NULL THEN 'temperature_missing'
            WHEN isnan(temperature) OR temperature NOT BETWEEN -100 AND 100 THEN 'temperature_range'
            WHEN precipitation IS NULL THEN 'precipitation_missing'
            WHEN isnan(precipitation) OR precipitation NOT BETWEEN 0 AND 1000 THEN 'precipitation_range'
            WHEN wind_speed IS NULL THEN 'wind_speed_missing'
            WHEN isnan(wind_speed) OR wind_speed NOT BETWEEN 0 AND 200 THEN 'wind_speed_range'
            WHEN clouds IS NULL THEN 'clouds_missing'
            WHEN isnan(clouds) OR clouds NOT BETWEEN 0 AND 100 THEN 'clouds_range'
            WHEN abs(received_at - timestamp) > 3600 THEN 'timestamp_range' END AS error,
       abs(received_at - timestamp) <= 3600 AS fresh, received_at - timestamp AS age_s
FROM (SELECT DISTINCT * FROM weather_readings)
