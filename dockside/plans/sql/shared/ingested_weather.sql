-- uses: polled_readings, accepted_information
SELECT * FROM (
    SELECT r.system_id, temperature, precipitation, wind_speed, clouds, r.fetched_at AS timestamp,
           s.lat, s.lon, batch_id
    FROM polled_readings r JOIN accepted_information s USING (batch_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_id
        ORDER BY 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - r.lat) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2)))), pos
    )
)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY system_id, lat, lon)
