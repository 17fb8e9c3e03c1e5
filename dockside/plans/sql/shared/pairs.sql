SELECT *, capacity - num_docks_available AS used, (capacity - num_docks_available) / nullif(capacity, 0) AS rate
FROM stations_info JOIN stations_status USING (station_id)
