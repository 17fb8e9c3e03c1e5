-- uses: valid_stations
WITH polls AS (SELECT * FROM valid_stations QUALIFY pos = min(pos) OVER (PARTITION BY station_id, batch_id)),
marked AS (
    SELECT *, (name, lat, lon, capacity) IS DISTINCT FROM
              lag((name, lat, lon, capacity)) OVER (PARTITION BY station_id ORDER BY fetched_at, batch_id) AS differs
    FROM polls
),
numbered AS (
    SELECT *, sum(differs::INTEGER) OVER (PARTITION BY station_id ORDER BY fetched_at, batch_id)::INTEGER AS version
    FROM marked
)
SELECT station_id, version, name, lat, lon, capacity, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to, count(*) AS polls
FROM numbered
GROUP BY station_id, version, name, lat, lon, capacity
