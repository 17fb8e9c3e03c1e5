-- uses: status_steps
WITH held AS (
    SELECT *, least(next_at, fetched_at + 3600) AS held_until,
           floor(fetched_at / 86400)::INTEGER + unnest([0, 1]) AS day_no
    FROM status_steps
    WHERE next_at IS NOT NULL
)
SELECT station_id, DATE '1970-01-01' + day_no AS day, sum(seconds) AS covered_s,
       sum(if(num_bikes_available = 0, seconds, 0)) AS empty_s, sum(if(num_docks_available = 0, seconds, 0)) AS full_s,
       sum(num_bikes_available * seconds) / sum(seconds) AS avg_bikes
FROM (
    SELECT *, least(held_until, (day_no + 1) * 86400e0) - greatest(fetched_at, day_no * 86400e0) AS seconds FROM held
)
WHERE seconds > 0
GROUP BY station_id, day_no
