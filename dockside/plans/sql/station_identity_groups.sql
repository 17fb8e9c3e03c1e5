WITH RECURSIVE
sightings AS (
    SELECT DISTINCT station_id, lat, lon
    FROM (SELECT * FROM stations_info UNION ALL BY NAME SELECT * FROM station_info_log)
    WHERE station_id <> '' AND isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180
),
links AS (SELECT a.station_id AS here, b.station_id AS there FROM sightings a JOIN sightings b USING (lat, lon)),
reached AS (
    SELECT station_id, station_id AS origin FROM sightings
    UNION
    SELECT there, origin FROM reached JOIN links ON here = station_id
),
members AS (SELECT station_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT station_id, group_id, group_ids, group_locations
FROM members
JOIN (
    SELECT group_id, count(DISTINCT station_id) AS group_ids, count(DISTINCT (lat, lon)) AS group_locations
    FROM members JOIN sightings USING (station_id)
    GROUP BY ALL
) USING (group_id)
