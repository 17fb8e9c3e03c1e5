SELECT batch_id, count(*) AS records,
       to_json(list(struct_pack(station_id, num_bikes_available, num_docks_available, last_reported)
                    ORDER BY pos))::VARCHAR AS body
FROM (SELECT DISTINCT * FROM status_log)
GROUP BY batch_id
