-- uses: placed_status
SELECT system_id, side,
       row_number() OVER (PARTITION BY system_id, side
                          ORDER BY if(side = 'highest', -1, 1) * avg_utilization, station_id)::INTEGER AS place,
       station_id, name, readings, avg_utilization
FROM (
    SELECT station_id, count(*) AS readings, sum(used) / sum(capacity) AS avg_utilization,
           unnest(['highest', 'lowest']) AS side
    FROM placed_status
    WHERE capacity <> 0
    GROUP BY station_id
)
JOIN directory USING (station_id)
QUALIFY place <= 5
