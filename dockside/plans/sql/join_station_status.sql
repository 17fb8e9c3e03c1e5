-- uses: pairs
SELECT system_id, station_id, name, lat, lon, capacity, num_bikes_available, num_docks_available, last_reported,
       rate AS utilization_rate
FROM pairs
