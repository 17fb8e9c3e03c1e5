-- uses: observations
SELECT (floor(timestamp / 3600) - 24 * floor(timestamp / 86400))::INTEGER AS hour, avg(rate) AS avg_utilization,
       avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
       avg(wind_speed) AS avg_wind_speed, avg(clouds) AS avg_clouds, count(*) AS count
FROM observations
GROUP BY ALL
