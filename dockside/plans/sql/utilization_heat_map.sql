-- uses: placed_status
SELECT floor(lat * 100)::INTEGER AS cell_lat, floor(lon * 100)::INTEGER AS cell_lon,
       (floor(fetched_at / 3600) - 24 * floor(fetched_at / 86400))::INTEGER AS hour,
       count(DISTINCT station_id) AS stations, count(*) AS readings,
       sum(used) / nullif(sum(capacity), 0) AS utilization_rate
FROM placed_status
GROUP BY ALL
