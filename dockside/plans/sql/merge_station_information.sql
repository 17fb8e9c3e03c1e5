-- uses: accepted_stations
WITH RECURSIVE
polls AS (
    SELECT system_id, row_number() OVER (PARTITION BY system_id ORDER BY batch_id) AS step,
           list(struct_pack(station_id, name, lat, lon, capacity, region_id, batch_id) ORDER BY pos) AS records
    FROM accepted_stations
    GROUP BY system_id, batch_id
),
tables AS (
    SELECT system_id, 0::BIGINT AS step,
           list(struct_pack(station_id, name, lat, lon, capacity, region_id := NULL::VARCHAR, batch_id := NULL::BIGINT)
                ORDER BY row_id) AS content
    FROM stations_info GROUP BY system_id
    UNION ALL
    SELECT system_id, 0, [] FROM polls ANTI JOIN stations_info USING (system_id) WHERE step = 1
    UNION ALL
    SELECT system_id, step,
           list_filter(grown, lambda kept, i:
               len(list_filter(grown[i + 1:], lambda later: later.lat = kept.lat AND later.lon = kept.lon)) = 0)
    FROM (
        SELECT polls.system_id, polls.step, list_transform(content, lambda held: held.station_id) AS ids,
               list_concat(content, list_filter(records, lambda r: NOT list_contains(ids, r.station_id))) AS grown
        FROM tables JOIN polls ON polls.system_id = tables.system_id AND polls.step = tables.step + 1
    )
)
SELECT system_id, unnest(content, recursive := true)
FROM (SELECT system_id, arg_max(content, step) AS content FROM tables GROUP BY system_id)
