-- uses: documents
SELECT batch_id, system_id,
       CASE WHEN json_type(information, '$.url') = 'VARCHAR' THEN information ->> '$.url' END AS station_info_url,
       CASE WHEN json_type(status, '$.url') = 'VARCHAR' THEN status ->> '$.url' END AS station_status_url
FROM (
    SELECT batch_id, system_id, json_extract(document, '$.data.en.feeds[*]') AS entries,
           list_filter(entries, lambda entry: (entry ->> '$.name') = 'station_information')[1] AS information,
           list_filter(entries, lambda entry: (entry ->> '$.name') = 'station_status')[1] AS status
    FROM documents
    WHERE feed = 'discovery'
)
