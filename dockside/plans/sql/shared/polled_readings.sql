-- uses: weather_documents
SELECT * FROM weather_documents
WHERE batch_id IS NOT NULL AND valid_point AND valid_metrics AND abs(fetched_at - received_at) <= 3600
