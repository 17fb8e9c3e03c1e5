SELECT * FROM stations_info UNION ALL BY NAME SELECT * FROM station_info_log
