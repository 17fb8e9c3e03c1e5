SELECT DISTINCT * FROM status_log
WHERE station_id <> '' AND num_bikes_available >= 0 AND num_docks_available >= 0
