-- uses: placed_status
SELECT system_id, hour_start, count(*) AS stations, count(*) FILTER (num_bikes_available = 0) AS empty_stations,
       count(*) FILTER (num_docks_available = 0) AS full_stations,
       sum(used)::BIGINT AS total_bikes_used, sum(capacity)::BIGINT AS total_capacity,
       sum(used) / nullif(sum(capacity), 0) AS city_utilization_rate
FROM (
    SELECT *, floor(fetched_at / 3600)::BIGINT * 3600 AS hour_start
    FROM placed_status
    QUALIFY 1 = row_number() OVER (
        PARTITION BY system_id, hour_start, station_id ORDER BY fetched_at DESC, batch_id DESC, pos DESC)
)
GROUP BY ALL
