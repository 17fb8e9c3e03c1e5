WITH gaps AS (
    SELECT *, last_reported - lag(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported) AS gap
    FROM (
        SELECT DISTINCT station_id, last_reported FROM status_log
        WHERE station_id <> '' AND abs(last_reported - fetched_at) <= 3600
    )
)
SELECT station_id, min(last_reported) AS first_report, max(last_reported) AS last_report, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (gap > 10800) OVER (PARTITION BY station_id ORDER BY last_reported) AS session FROM gaps
)
GROUP BY station_id, session
