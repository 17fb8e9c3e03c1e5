-- uses: status_steps
SELECT arg_min(batch_id, step) AS batch_id, arg_min(pos, step) AS pos, station_id, state,
       min(fetched_at) AS started_at, last(next_at ORDER BY step) AS ended_at, count(*) AS readings
FROM (SELECT *, step - row_number() OVER (PARTITION BY station_id, state ORDER BY step) AS run FROM status_steps)
WHERE state <> 'ok'
GROUP BY station_id, state, run
