SELECT batch_id, pos, 'station_status' AS topic,
       to_json(struct_pack(station_id, num_bikes_available, num_docks_available, last_reported))::VARCHAR AS value
FROM (SELECT DISTINCT * FROM status_log)
