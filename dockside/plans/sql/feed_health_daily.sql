WITH fetches AS (
    SELECT *, DATE '1970-01-01' + floor(fetched_at / 86400)::INTEGER AS day FROM (SELECT DISTINCT * FROM feed_payloads)
),
numbered AS (
    SELECT *, count(payload) OVER (PARTITION BY system_id, feed, day ORDER BY batch_id) AS successes FROM fetches
),
runs AS (
    SELECT *, count(*) FILTER (payload IS NULL) OVER (PARTITION BY system_id, feed, day, successes) AS run FROM numbered
)
SELECT system_id, feed, day, count(*) AS fetches, count(*) - count(payload) AS failed,
       count(*) FILTER (failure = 'timeout') AS timeouts,
       count(*) FILTER (http_status BETWEEN 400 AND 599) AS http_errors,
       avg(elapsed_s) AS avg_elapsed_s, max(elapsed_s) AS max_elapsed_s, max(run) AS longest_failed_run
FROM runs
GROUP BY ALL
