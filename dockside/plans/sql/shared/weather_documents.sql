SELECT *,
       CASE WHEN regexp_full_match(req_lat, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN req_lat::DOUBLE END AS lat,
       CASE WHEN regexp_full_match(req_lon, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN req_lon::DOUBLE END AS lon,
       CASE WHEN coalesce(req_lat, '') = '' OR coalesce(req_lon, '') = '' THEN 'missing'
            WHEN lat IS NULL AND NOT regexp_full_match(req_lat, '(?i)\s*[+-]?(nan|inf|infinity)\s*')
              OR lon IS NULL AND NOT regexp_full_match(req_lon, '(?i)\s*[+-]?(nan|inf|infinity)\s*')
            THEN 'not_numeric' END AS format_error,
       (abs(lat) <= 90 AND abs(lon) <= 180) IS TRUE AS valid_point,
       (json_exists(document, '$.main.temp') AND json_exists(document, '$.wind.speed')
        AND json_exists(document, '$.clouds.all')
        AND coalesce(json_type(document, '$.rain'), 'OBJECT') = 'OBJECT') IS TRUE AS readable,
       CASE WHEN readable AND json_type(document, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (document ->> '$.main.temp')::DOUBLE END AS temperature,
       CASE WHEN readable AND NOT json_exists(document, '$.rain.1h') THEN 0
            WHEN readable AND json_type(document, '$.rain.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (document ->> '$.rain.1h')::DOUBLE END AS precipitation,
       CASE WHEN readable AND json_type(document, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (document ->> '$.wind.speed')::DOUBLE END AS wind_speed,
       CASE WHEN readable AND json_type(document, '$.clouds.all') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (document ->> '$.clouds.all')::DOUBLE END AS clouds,
       (temperature BETWEEN -100 AND 100 AND precipitation BETWEEN 0 AND 1000
        AND wind_speed BETWEEN 0 AND 200 AND clouds BETWEEN 0 AND 100) IS TRUE AS valid_metrics
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM (SELECT * FROM weather_calls UNION BY NAME SELECT * FROM feed_payloads WHERE feed = 'weather')
)
