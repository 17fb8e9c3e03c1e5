-- uses: message_records
WITH identified AS (
    SELECT * FROM message_records WHERE station_id <> '' AND (record -> '$.station_id')::VARCHAR <> '0'
), listings AS (
    SELECT station_id, name, capacity
    FROM identified
    WHERE topic = 'station_information' AND name <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND capacity >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY message_id DESC, pos DESC) = 1
), statuses AS (
    SELECT station_id, num_docks_available
    FROM identified
    WHERE topic = 'station_status' AND num_bikes_available >= 0 AND num_docks_available >= 0
      AND json_exists(record, '$.last_reported')
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY message_id DESC, pos DESC) = 1
)
SELECT *, (capacity - num_docks_available) / nullif(capacity, 0) AS utilization_rate,
       sum(capacity - num_docks_available) OVER () / nullif(sum(capacity) OVER (), 0) AS city_utilization_rate
FROM listings JOIN statuses USING (station_id)
