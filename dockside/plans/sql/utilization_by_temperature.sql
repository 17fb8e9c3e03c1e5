-- uses: observations
SELECT CASE WHEN temperature < 10 THEN 'Cold (< 10°C)' WHEN temperature <= 20 THEN 'Mild (10-20°C)'
            WHEN temperature <= 30 THEN 'Warm (20-30°C)' ELSE 'Hot (> 30°C)' END AS temp_range,
       avg(rate) AS avg_utilization, count(*) AS count, row_number() OVER (ORDER BY temp_range)::INTEGER AS row_no
FROM observations
GROUP BY temp_range
