-- uses: placed_status
SELECT station_id, capacity, count(*) AS readings, count(*) FILTER (gap < 0) AS over_capacity,
       count(*) FILTER (gap > 0) AS under_capacity, count(*) FILTER (used < 0) AS docks_over_capacity,
       avg(gap) AS avg_gap
FROM (SELECT *, used::HUGEINT - num_bikes_available AS gap FROM placed_status)
GROUP BY ALL
HAVING bool_or(gap <> 0)
