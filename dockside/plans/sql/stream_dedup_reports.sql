-- uses: valid_status
SELECT station_id, num_bikes_available, num_docks_available, last_reported, batch_id, pos
FROM valid_status
WHERE abs(last_reported - fetched_at) <= 3600
QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY batch_id, pos) = 1
