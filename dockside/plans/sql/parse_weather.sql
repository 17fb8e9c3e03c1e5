-- uses: calls
SELECT call_id, readable, temperature, precipitation, wind_speed, clouds, called_at AS timestamp FROM calls
