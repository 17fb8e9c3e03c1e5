-- uses: ingested_status
SELECT * FROM ingested_status
