-- uses: pairs
SELECT * FROM pairs JOIN weather_data USING (lat, lon)
