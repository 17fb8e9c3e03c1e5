SELECT DISTINCT * FROM weather_readings WHERE timestamp BETWEEN received_at - 3600 AND received_at + 3600
