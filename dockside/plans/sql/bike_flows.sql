-- uses: status_steps
SELECT station_id, DATE '1970-01-01' + floor(fetched_at / 86400)::INTEGER AS day, count(*) AS changes,
       sum(greatest(-change, 0))::BIGINT AS bikes_taken, sum(greatest(change, 0))::BIGINT AS bikes_returned
FROM status_steps
WHERE change IS NOT NULL
GROUP BY ALL
