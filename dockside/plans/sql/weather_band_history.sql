-- uses: status_weather
SELECT system_id, coalesce(warmth, 'All') AS temp_range, coalesce(wetness, 'All') AS precip_range,
       avg(rate) AS avg_utilization, count(*) AS count
FROM (
    SELECT system_id, rate,
           CASE WHEN temperature < 10 THEN 'Cold (< 10°C)' WHEN temperature <= 20 THEN 'Mild (10-20°C)'
                WHEN temperature <= 30 THEN 'Warm (20-30°C)' ELSE 'Hot (> 30°C)' END AS warmth,
           CASE WHEN precipitation = 0 THEN 'No Rain'
                WHEN precipitation BETWEEN 0 AND 2.5 THEN 'Light Rain (0-2.5mm)'
                WHEN precipitation BETWEEN 0 AND 7.6 THEN 'Moderate Rain (2.5-7.6mm)'
                ELSE 'Heavy Rain (>7.6mm)' END AS wetness
    FROM status_weather
    WHERE reading_id IS NOT NULL
)
GROUP BY system_id, CUBE (warmth, wetness)
