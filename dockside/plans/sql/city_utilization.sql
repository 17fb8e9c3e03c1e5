-- uses: pairs
SELECT sum(used)::BIGINT AS total_bikes_used, sum(capacity)::BIGINT AS total_capacity,
       sum(used) / nullif(sum(capacity), 0) AS city_utilization_rate
FROM pairs
