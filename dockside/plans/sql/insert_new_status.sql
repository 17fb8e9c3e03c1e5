-- uses: accepted_status
SELECT * FROM stations_status
UNION ALL BY NAME (
    SELECT station_id, num_bikes_available, num_docks_available, last_reported, batch_id, pos
    FROM accepted_status ANTI JOIN stations_status USING (station_id)
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY station_id)
)
