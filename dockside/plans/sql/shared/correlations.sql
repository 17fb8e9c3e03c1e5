-- uses: observations
SELECT CASE WHEN count(DISTINCT temperature + 0 * rate) > 1 AND count(DISTINCT rate + 0 * temperature) > 1
            THEN corr(temperature, rate) END AS temperature_correlation,
       CASE WHEN count(DISTINCT precipitation + 0 * rate) > 1 AND count(DISTINCT rate + 0 * precipitation) > 1
            THEN corr(precipitation, rate) END AS precipitation_correlation,
       CASE WHEN count(DISTINCT wind_speed + 0 * rate) > 1 AND count(DISTINCT rate + 0 * wind_speed) > 1
            THEN corr(wind_speed, rate) END AS wind_speed_correlation,
       CASE WHEN count(DISTINCT clouds + 0 * rate) > 1 AND count(DISTINCT rate + 0 * clouds) > 1
            THEN corr(clouds, rate) END AS clouds_correlation
FROM observations
