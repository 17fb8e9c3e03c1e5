SELECT station_id, count(*) FILTER (state = 'fresh') AS fresh_rows, count(*) FILTER (state = 'stale') AS stale_rows,
       count(*) FILTER (state = 'ahead') AS ahead_rows, count(*) FILTER (state = 'unknown') AS unknown_rows,
       last(state ORDER BY batch_id, pos) AS last_state,
       max(last_reported) FILTER (state = 'fresh') AS last_fresh_report
FROM (
    SELECT DISTINCT *,
           CASE WHEN last_reported IS NULL THEN 'unknown' WHEN last_reported < fetched_at - 3600 THEN 'stale'
                WHEN last_reported > fetched_at + 3600 THEN 'ahead' ELSE 'fresh' END AS state
    FROM status_log
    WHERE station_id <> ''
)
GROUP BY station_id
