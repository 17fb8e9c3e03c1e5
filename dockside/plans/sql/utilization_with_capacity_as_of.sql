-- uses: valid_status, directory
WITH listed AS (
    SELECT station_id, fetched_at, capacity FROM station_info_log WHERE capacity >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY batch_id DESC, pos) = 1
)
SELECT batch_id, pos, s.station_id, coalesce(l.capacity, d.capacity) AS capacity,
       CASE WHEN l.capacity IS NOT NULL THEN 'log' WHEN d.capacity IS NOT NULL THEN 'stored' ELSE 'none' END AS source,
       (coalesce(l.capacity, d.capacity) - num_docks_available) / nullif(coalesce(l.capacity, d.capacity), 0)
           AS utilization_rate
FROM valid_status s
ASOF LEFT JOIN listed l ON s.station_id = l.station_id AND s.fetched_at >= l.fetched_at
LEFT JOIN directory d ON s.station_id = d.station_id
