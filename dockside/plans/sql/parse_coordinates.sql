-- uses: calls
SELECT call_id,
       if(format_error IS NULL, TRY_CAST(req_lat AS DOUBLE), NULL) AS lat,
       if(format_error IS NULL, TRY_CAST(req_lon AS DOUBLE), NULL) AS lon,
       format_error AS error
FROM calls
