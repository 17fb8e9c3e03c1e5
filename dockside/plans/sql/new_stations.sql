SELECT station_id, name, lat, lon, capacity, system_id, batch_id AS first_batch_id,
       count(DISTINCT batch_id) OVER (PARTITION BY station_id) AS batches
FROM station_info_log ANTI JOIN stations_info USING (station_id)
WHERE station_id <> ''
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch_id, pos) = 1
