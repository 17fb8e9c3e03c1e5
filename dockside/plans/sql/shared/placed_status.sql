-- uses: valid_status, directory
SELECT valid_status.*, lat, lon, capacity, capacity - num_docks_available AS used,
       (capacity - num_docks_available) / nullif(capacity, 0) AS rate
FROM valid_status JOIN directory USING (station_id)
