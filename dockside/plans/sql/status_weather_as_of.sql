-- uses: status_weather
SELECT batch_id, pos, station_id, rate AS utilization_rate, reading_id, temperature, precipitation, wind_speed, clouds
FROM status_weather
