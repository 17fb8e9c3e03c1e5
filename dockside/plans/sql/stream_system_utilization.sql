-- uses: placed_status
SELECT system_id, floor(last_reported / 3600)::BIGINT * 3600 AS window_start, count(*) AS readings,
       sum(used)::BIGINT AS total_bikes_used, sum(capacity)::BIGINT AS total_capacity,
       sum(used) / nullif(sum(capacity), 0) AS utilization_rate
FROM placed_status
WHERE abs(last_reported - fetched_at) <= 3600
GROUP BY ALL
