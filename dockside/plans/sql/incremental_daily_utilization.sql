-- uses: placed_status
SELECT station_id, DATE '1970-01-01' + floor(fetched_at / 86400)::INTEGER AS day, count(*) AS readings,
       avg(rate) AS avg_utilization, min(rate) AS min_utilization, max(rate) AS max_utilization
FROM placed_status
WHERE capacity <> 0
GROUP BY ALL
