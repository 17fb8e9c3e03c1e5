SELECT req_lat, req_lon, count(*) AS calls, sum(count(*)) OVER ()::BIGINT AS total_calls
FROM (SELECT DISTINCT * FROM weather_calls)
WHERE req_lat <> '' AND req_lon <> ''
GROUP BY req_lat, req_lon
QUALIFY calls * 100 >= total_calls
