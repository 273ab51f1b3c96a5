-- uses: observations
WITH hourly AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM observations)
SELECT station, hour_start, avg(no2) AS no2, avg(o3) AS o3, avg(pm10) AS pm10, avg(pm25) AS pm25
FROM (
    SELECT *
    FROM (SELECT DISTINCT station FROM hourly),
        (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hourly)
)
LEFT JOIN hourly USING (station, hour_start)
GROUP BY ALL
