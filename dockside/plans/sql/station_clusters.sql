WITH RECURSIVE
links AS (
    SELECT a.row_id AS here, b.row_id AS there
    FROM stations_info a JOIN stations_info b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.5
),
reached AS (
    SELECT row_id, row_id AS origin FROM stations_info
    UNION
    SELECT there, origin FROM reached JOIN links ON here = row_id WHERE origin < there
)
SELECT row_id, station_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       sum(capacity) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_capacity, neighbours
FROM stations_info
JOIN (SELECT row_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (row_id)
JOIN (SELECT here AS row_id, count(*) - 1 AS neighbours FROM links GROUP BY ALL) USING (row_id)
