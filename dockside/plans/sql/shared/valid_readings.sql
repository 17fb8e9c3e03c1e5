SELECT DISTINCT * FROM weather_readings
WHERE temperature BETWEEN -100 AND 100 AND precipitation BETWEEN 0 AND 1000 AND wind_speed BETWEEN 0 AND 200
  AND clouds BETWEEN 0 AND 100 AND NOT isnan(temperature + precipitation + wind_speed + clouds)
  AND abs(timestamp - received_at) <= 3600
