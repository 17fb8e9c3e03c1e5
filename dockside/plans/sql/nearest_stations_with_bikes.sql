-- uses: calls, point_distances
SELECT call_id, place, row_id, station_id, bikes, distance_km
FROM calls
JOIN (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, row_id)::INTEGER AS place
    FROM point_distances
    JOIN (SELECT station_id, max(num_bikes_available) AS bikes FROM stations_status GROUP BY ALL) USING (station_id)
    WHERE bikes > 0 AND distance_km <= 1
    QUALIFY place <= 3
) USING (lat, lon)
