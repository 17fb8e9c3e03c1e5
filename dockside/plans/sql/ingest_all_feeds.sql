-- uses: ingested_stations, ingested_status, ingested_weather
WITH handed AS (
    SELECT batch_id, feed, count(*) AS size FROM accepted_information GROUP BY ALL
    UNION ALL
    SELECT batch_id, feed, count(*) FROM status_records
    GROUP BY ALL HAVING count(short_error) = 0 AND bool_or(has_clock)
    UNION ALL
    SELECT batch_id, feed, (batch_id IN (SELECT batch_id FROM accepted_information))::BIGINT FROM polled_readings
),
kept AS (
    SELECT batch_id, 'station_information' AS feed, count(*) AS survivors FROM ingested_stations GROUP BY ALL
    UNION ALL SELECT batch_id, 'station_status', count(*) FROM ingested_status GROUP BY ALL
    UNION ALL SELECT batch_id, 'weather', count(*) FROM ingested_weather GROUP BY ALL
)
SELECT batch_id, feed, system_id,
       CASE WHEN payload IS NULL THEN 'not_fetched' WHEN size IS NULL THEN 'rejected'
            WHEN size = 0 THEN 'no_stations' ELSE 'accepted' END AS outcome,
       coalesce(size, 0) AS records, coalesce(survivors, 0) AS rows_kept
FROM documents LEFT JOIN handed USING (batch_id, feed) LEFT JOIN kept USING (batch_id, feed)
WHERE feed IN ('station_information', 'station_status', 'weather')
