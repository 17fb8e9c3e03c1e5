-- uses: ingested_weather
SELECT * FROM ingested_weather
