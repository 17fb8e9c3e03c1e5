SELECT batch_id, count(*) AS records, count(error) AS bad_records, count(error) = 0 AS accepted,
       min(pos) FILTER (error IS NOT NULL) AS first_error_pos,
       arg_min(error, pos) FILTER (error IS NOT NULL) AS first_error
FROM (
    SELECT DISTINCT *,
           CASE WHEN coalesce(station_id, '') = '' THEN 'station_id'
                WHEN coalesce(num_bikes_available, -1) < 0 THEN 'num_bikes_available'
                WHEN coalesce(num_docks_available, -1) < 0 THEN 'num_docks_available' END AS error
    FROM status_log
)
GROUP BY batch_id
