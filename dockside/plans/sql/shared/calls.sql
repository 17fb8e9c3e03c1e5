-- uses: weather_documents
SELECT * FROM weather_documents WHERE call_id IS NOT NULL
