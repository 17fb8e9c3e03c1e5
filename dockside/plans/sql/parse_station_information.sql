-- uses: information_records
SELECT batch_id, pos, system_id, station_id, name, lat, lon, capacity FROM information_records
