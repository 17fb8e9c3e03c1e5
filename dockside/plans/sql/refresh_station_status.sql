-- uses: accepted_status
SELECT * FROM stations_status ANTI JOIN accepted_status USING (station_id)
UNION ALL BY NAME (
    SELECT station_id, num_bikes_available, num_docks_available, last_reported, batch_id, pos
    FROM accepted_status
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch_id DESC, pos DESC) = 1
)
