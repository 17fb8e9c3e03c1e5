-- uses: placed_status
SELECT placed_status.*, timezone(coalesce(zone, 'UTC'), to_timestamp(floor(fetched_at))) AS local_time
FROM placed_status
LEFT JOIN (
    SELECT system_id, time_zone AS zone FROM bike_systems WHERE time_zone IN (SELECT name FROM pg_timezone_names())
) USING (system_id)
WHERE capacity <> 0
