-- uses: local_status
SELECT system_id, isodow(local_time)::INTEGER AS weekday, hour(local_time)::INTEGER AS hour, count(*) AS readings,
       count(DISTINCT station_id) AS stations, avg(rate) AS avg_utilization
FROM local_status
GROUP BY ALL
