-- uses: status_records
SELECT batch_id, pos, system_id, fetched_at, station_id, num_bikes_available, num_docks_available, last_reported
FROM status_records
