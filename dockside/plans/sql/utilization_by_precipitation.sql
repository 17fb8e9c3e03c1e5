-- uses: observations
SELECT CASE WHEN precipitation = 0 THEN 'No Rain'
            WHEN precipitation BETWEEN 0 AND 2.5 THEN 'Light Rain (0-2.5mm)'
            WHEN precipitation BETWEEN 0 AND 7.6 THEN 'Moderate Rain (2.5-7.6mm)'
            ELSE 'Heavy Rain (>7.6mm)' END AS precip_range,
       avg(rate) AS avg_utilization, count(*) AS count,
       row_number() OVER (ORDER BY avg(rate) DESC NULLS LAST, precip_range)::INTEGER AS row_no
FROM observations
GROUP BY precip_range
