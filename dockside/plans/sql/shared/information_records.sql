-- uses: listed_records
SELECT *,
       CASE WHEN json_type(record, '$.station_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN record ->> '$.station_id' END AS station_id,
       CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS name,
       CASE WHEN regexp_full_match(record ->> '$.lat', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN (record ->> '$.lat')::DOUBLE END AS lat,
       CASE WHEN regexp_full_match(record ->> '$.lon', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN (record ->> '$.lon')::DOUBLE END AS lon,
       CASE WHEN json_type(record, '$.capacity') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.capacity' AS BIGINT) END AS capacity,
       CASE WHEN list_has_all(json_keys(record), ['station_id', 'name', 'lat', 'lon', 'capacity']) IS NOT TRUE
                 THEN 'missing_key'
            WHEN coalesce(station_id, '') = '' OR (record -> '$.station_id')::VARCHAR = '0' THEN 'station_id'
            WHEN coalesce(name, '') = '' THEN 'name'
            WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'coordinates'
            WHEN coalesce(capacity, -1) < 0 THEN 'capacity' END AS error
FROM listed_records
WHERE feed = 'station_information'
