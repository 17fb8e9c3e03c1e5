WITH readings AS (SELECT DISTINCT * FROM status_log WHERE station_id <> ''),
kept AS (
    SELECT station_id,
           unnest(list_reduce(list([fetched_at] ORDER BY fetched_at),
                              lambda taken, next: if(next[1] - taken[-1] >= 300, taken || next, taken))) AS fetched_at
    FROM readings
    GROUP BY station_id
)
SELECT batch_id, pos, fetched_at, station_id, num_bikes_available, num_docks_available, last_reported
FROM readings JOIN kept USING (station_id, fetched_at)
QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY batch_id, pos) = 1
