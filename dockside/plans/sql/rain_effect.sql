-- uses: placed_status, valid_readings
WITH hours AS (
    SELECT *, avg(rate) FILTER (NOT wet) OVER (PARTITION BY system_id, hour % 24) AS baseline
    FROM (
        SELECT system_id, floor(fetched_at / 3600) AS hour, avg(rate) AS rate
        FROM placed_status WHERE capacity <> 0 GROUP BY ALL
    )
    JOIN (
        SELECT system_id, floor(timestamp / 3600) AS hour, bool_or(precipitation > 0) AS wet
        FROM valid_readings GROUP BY ALL
    ) USING (system_id, hour)
)
SELECT system_id, count(*) AS wet_hours, avg(rate) AS wet_utilization, avg(baseline) AS dry_utilization
FROM hours
WHERE wet AND baseline IS NOT NULL
GROUP BY system_id
