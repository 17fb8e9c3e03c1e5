-- uses: placed_status, valid_readings
SELECT s.*, reading_id, temperature, precipitation, wind_speed, clouds
FROM placed_status s
LEFT JOIN valid_readings r ON s.lat = r.lat AND s.lon = r.lon AND timestamp BETWEEN fetched_at - 3600 AND fetched_at
QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY timestamp DESC, reading_id DESC) = 1
