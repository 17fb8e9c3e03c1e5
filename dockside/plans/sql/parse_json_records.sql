-- uses: message_records
SELECT * EXCLUDE (record) FROM message_records
