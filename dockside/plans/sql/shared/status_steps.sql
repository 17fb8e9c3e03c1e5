-- uses: valid_status
SELECT *,
       CASE WHEN num_bikes_available = 0 AND num_docks_available = 0 THEN 'closed'
            WHEN num_bikes_available = 0 THEN 'empty'
            WHEN num_docks_available = 0 THEN 'full' ELSE 'ok' END AS state,
       row_number() OVER history AS step, lead(fetched_at) OVER history AS next_at,
       num_bikes_available - lag(num_bikes_available) OVER history AS change
FROM valid_status
WINDOW history AS (PARTITION BY station_id ORDER BY fetched_at, batch_id, pos)
