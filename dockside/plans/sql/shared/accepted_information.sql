-- uses: information_records
SELECT * FROM information_records
WHERE batch_id NOT IN (SELECT batch_id FROM information_records WHERE error IS NOT NULL)
