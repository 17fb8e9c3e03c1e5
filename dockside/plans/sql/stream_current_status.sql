-- uses: message_records
SELECT station_id, num_bikes_available, num_docks_available, last_reported, message_id, pos
FROM message_records
WHERE topic = 'station_status' AND station_id <> '' AND (record -> '$.station_id')::VARCHAR <> '0'
  AND num_bikes_available >= 0 AND num_docks_available >= 0 AND json_exists(record, '$.last_reported')
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY message_id DESC, pos DESC) = 1
