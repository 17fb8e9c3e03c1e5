-- uses: information_records
SELECT batch_id, pos, system_id, error FROM information_records
