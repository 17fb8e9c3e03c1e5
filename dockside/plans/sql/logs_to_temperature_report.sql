-- uses: valid_status, snapped_calls
SELECT CASE WHEN temperature < 10 THEN 'Cold (< 10°C)' WHEN temperature <= 20 THEN 'Mild (10-20°C)'
            WHEN temperature <= 30 THEN 'Warm (20-30°C)' ELSE 'Hot (> 30°C)' END AS temp_range,
       avg((capacity - num_docks_available) / nullif(capacity, 0)) AS avg_utilization, count(*) AS count
FROM stations_info
JOIN (
    SELECT * FROM valid_status QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch_id, pos) = 1
) USING (station_id)
JOIN (SELECT * FROM snapped_calls QUALIFY call_id = max(call_id) OVER (PARTITION BY lat, lon)) USING (lat, lon)
GROUP BY ALL
