-- uses: documents
SELECT batch_id, feed, system_id, url, fetched_at, elapsed_s,
       (generate_subscripts(records, 1) - 1)::INTEGER AS pos, unnest(records) AS record
FROM (SELECT *, json_extract(document, '$.data.stations[*]') AS records FROM documents)
