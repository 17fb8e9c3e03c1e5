-- uses: status_steps
SELECT batch_id, pos, station_id, fetched_at,
       lag(state, 1, 'ok') OVER (PARTITION BY station_id ORDER BY batch_id, pos) AS previous_state, state
FROM (
    SELECT * FROM status_steps
    QUALIFY (fetched_at <= max(fetched_at) OVER (
        PARTITION BY station_id ORDER BY batch_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
QUALIFY state <> previous_state
