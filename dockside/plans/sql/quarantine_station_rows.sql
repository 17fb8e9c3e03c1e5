SELECT DISTINCT batch_id, pos, system_id, station_id, name, lat, lon, capacity,
       CASE WHEN coalesce(station_id, '') = '' THEN 'station_id'
            WHEN coalesce(name, '') = '' THEN 'name'
            WHEN (isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'coordinates'
            WHEN coalesce(capacity, -1) < 0 THEN 'capacity' END AS error
FROM station_info_log
WHERE error IS NOT NULL
