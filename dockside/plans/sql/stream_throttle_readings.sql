SELECT taken.call_id, req_lat, req_lon, taken.called_at
FROM (
    SELECT req_lat, req_lon,
           unnest(list_reduce(
               list([struct_pack(call_id, called_at)] ORDER BY call_id),
               lambda so_far, next: if(next[1].called_at - so_far[-1].called_at >= 300, so_far || next, so_far)
           )) AS taken
    FROM weather_calls
    WHERE req_lat <> '' AND req_lon <> ''
    GROUP BY req_lat, req_lon
)
