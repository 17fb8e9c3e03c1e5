-- uses: ingested_stations
SELECT * FROM ingested_stations
