-- uses: valid_readings
SELECT * FROM valid_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY lat, lon)
