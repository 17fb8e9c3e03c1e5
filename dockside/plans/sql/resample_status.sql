-- uses: status_steps
WITH grid AS (
    SELECT station_id,
           3600 * unnest(generate_series(ceil(min(fetched_at) / 3600)::BIGINT, floor(max(fetched_at) / 3600)::BIGINT))
               AS grid_time
    FROM status_steps
    GROUP BY station_id
)
SELECT grid.station_id, grid_time, num_bikes_available, num_docks_available, grid_time - fetched_at AS age_s
FROM grid
ASOF JOIN (SELECT * FROM status_steps WHERE next_at IS DISTINCT FROM fetched_at) s
    ON grid.station_id = s.station_id AND grid_time >= fetched_at
