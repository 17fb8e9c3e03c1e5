-- uses: status_steps
SELECT arg_min(batch_id, step) AS batch_id, arg_min(pos, step) AS pos, station_id, num_bikes_available,
       num_docks_available, min(fetched_at) AS fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS readings,
       DATE '1970-01-01' + floor(min(fetched_at) / 86400)::INTEGER AS day
FROM (
    SELECT *, step - row_number() OVER (
               PARTITION BY station_id, num_bikes_available, num_docks_available ORDER BY step) AS run
    FROM status_steps
)
GROUP BY station_id, num_bikes_available, num_docks_available, run
