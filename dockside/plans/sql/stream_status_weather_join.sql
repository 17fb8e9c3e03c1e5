-- uses: placed_status, valid_readings
SELECT batch_id, pos, reading_id, station_id, rate AS utilization_rate, temperature, precipitation, wind_speed, clouds
FROM placed_status JOIN valid_readings USING (lat, lon)
WHERE timestamp <= fetched_at AND fetched_at < timestamp + 300
