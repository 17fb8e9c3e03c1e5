-- uses: calls
SELECT call_id, if(valid_point, lat, NULL) AS lat, if(valid_point, lon, NULL) AS lon,
       coalesce(format_error, CASE WHEN (abs(calls.lat) <= 90) IS NOT TRUE THEN 'latitude'
                                   WHEN NOT valid_point THEN 'longitude' END) AS error
FROM calls
