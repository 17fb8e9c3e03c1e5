-- uses: status_records
SELECT batch_id, pos, system_id, CASE WHEN has_clock THEN short_error ELSE 'missing_key' END AS error, short_error
FROM status_records
