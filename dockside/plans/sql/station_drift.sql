-- uses: valid_stations, directory
SELECT station_id, batch_id,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(n.lat - d.lat) / 2), 2)
           + cos(radians(d.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - d.lon) / 2), 2)))) AS moved_km,
       n.name <> d.name AS renamed, n.capacity - d.capacity AS capacity_change
FROM directory d
JOIN (
    SELECT * FROM valid_stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch_id DESC, pos) = 1
) n USING (station_id)
WHERE (n.name, n.lat, n.lon, n.capacity) <> (d.name, d.lat, d.lon, d.capacity)
