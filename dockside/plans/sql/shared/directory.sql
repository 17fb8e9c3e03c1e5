SELECT * FROM stations_info QUALIFY row_id = min(row_id) OVER (PARTITION BY station_id)
