-- uses: listed_records
SELECT *,
       CASE WHEN json_type(record, '$.station_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN record ->> '$.station_id' END AS station_id,
       CASE WHEN json_type(record, '$.num_bikes_available') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.num_bikes_available' AS BIGINT) END AS num_bikes_available,
       CASE WHEN json_type(record, '$.num_docks_available') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.num_docks_available' AS BIGINT) END AS num_docks_available,
       CASE WHEN json_type(record, '$.last_reported') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.last_reported' AS BIGINT) END AS last_reported,
       list_contains(json_keys(record), 'last_reported') IS TRUE AS has_clock,
       CASE WHEN list_has_all(json_keys(record), ['station_id', 'num_bikes_available', 'num_docks_available'])
                 IS NOT TRUE THEN 'missing_key'
            WHEN coalesce(station_id, '') = '' OR (record -> '$.station_id')::VARCHAR = '0' THEN 'station_id'
            WHEN coalesce(num_bikes_available, -1) < 0 THEN 'num_bikes_available'
            WHEN coalesce(num_docks_available, -1) < 0 THEN 'num_docks_available' END AS short_error
FROM listed_records
WHERE feed = 'station_status'
