SELECT DISTINCT * FROM station_info_log
WHERE batch_id NOT IN (
    SELECT batch_id FROM station_info_log
    WHERE (station_id <> '' AND name <> '' AND isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180
           AND capacity >= 0) IS NOT TRUE
)
