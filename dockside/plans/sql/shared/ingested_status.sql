-- uses: status_records
SELECT system_id, station_id, num_bikes_available, num_docks_available, last_reported, batch_id, pos
FROM status_records
WHERE batch_id IN (SELECT batch_id FROM status_records GROUP BY 1 HAVING count(short_error) = 0 AND bool_or(has_clock))
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY system_id, station_id)
