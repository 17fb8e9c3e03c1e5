SELECT message_id, pos, topic, record,
       CASE WHEN json_type(record, '$.station_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN record ->> '$.station_id' END AS station_id,
       CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS name,
       CASE WHEN regexp_full_match(record ->> '$.lat', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN (record ->> '$.lat')::DOUBLE END AS lat,
       CASE WHEN regexp_full_match(record ->> '$.lon', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN (record ->> '$.lon')::DOUBLE END AS lon,
       CASE WHEN json_type(record, '$.capacity') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.capacity' AS BIGINT) END AS capacity,
       CASE WHEN json_type(record, '$.num_bikes_available') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.num_bikes_available' AS BIGINT) END AS num_bikes_available,
       CASE WHEN json_type(record, '$.num_docks_available') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.num_docks_available' AS BIGINT) END AS num_docks_available,
       CASE WHEN json_type(record, '$.last_reported') LIKE '%BIGINT'
            THEN TRY_CAST(record ->> '$.last_reported' AS BIGINT) END AS last_reported,
       CASE WHEN json_type(record, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.temperature')::DOUBLE END AS temperature,
       CASE WHEN json_type(record, '$.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.precipitation')::DOUBLE END AS precipitation,
       CASE WHEN json_type(record, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.wind_speed')::DOUBLE END AS wind_speed,
       CASE WHEN json_type(record, '$.clouds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.clouds')::DOUBLE END AS clouds,
       CASE WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.timestamp')::DOUBLE END AS timestamp
FROM (
    SELECT message_id, topic, (generate_subscripts(records, 1) - 1)::INTEGER AS pos, unnest(records) AS record
    FROM (
        SELECT message_id, topic, CASE WHEN json_valid(value) THEN value::JSON END AS document,
               CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                    ELSE [document] END AS records
        FROM (SELECT DISTINCT message_id, topic, value FROM topic_messages)
    )
)
WHERE json_type(record) = 'OBJECT'
