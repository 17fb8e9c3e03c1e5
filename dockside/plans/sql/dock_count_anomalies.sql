-- uses: valid_status
WITH centred AS (
    SELECT *, floor(fetched_at / 3600) % 24 AS hour,
           median(num_docks_available::DOUBLE) OVER (PARTITION BY station_id, hour) AS median_docks
    FROM valid_status
)
SELECT batch_id, pos, station_id, num_docks_available, median_docks,
       median(abs(num_docks_available - median_docks)) OVER (PARTITION BY station_id, hour) AS spread
FROM centred
QUALIFY abs(num_docks_available - median_docks) > 5 * greatest(spread, 1)
