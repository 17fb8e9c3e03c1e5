-- uses: calls
SELECT req_lat || ',' || req_lon AS cache_key,
       replace(replace('https://weather.example/current?lat=' || req_lat || '&lon=' || req_lon || '&units=metric',
                       '+', '%2B'), ' ', '+') AS url,
       count(*) AS calls, min(called_at) AS first_called_at
FROM calls
WHERE valid_point
GROUP BY req_lat, req_lon
