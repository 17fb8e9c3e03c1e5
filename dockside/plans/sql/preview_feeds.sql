-- uses: accepted_information, status_records, polled_readings
SELECT batch_id, feed, pos, station_id, name, lat, lon, capacity, num_bikes_available, num_docks_available,
       temperature, precipitation, wind_speed, clouds, elapsed_s
FROM (
    SELECT * FROM accepted_information
    UNION ALL BY NAME
    (SELECT * FROM status_records QUALIFY count(short_error) OVER (PARTITION BY batch_id) = 0)
    UNION ALL BY NAME
    SELECT batch_id, feed, 0 AS pos, temperature, precipitation, wind_speed, clouds, elapsed_s FROM polled_readings
)
WHERE pos < 5
