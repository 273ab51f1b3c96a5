-- uses: observations
SELECT station, ts, reading_id, no2, o3, pm10, pm25, count(*) OVER (PARTITION BY station, ts) AS copies
FROM observations
QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY reading_id) = 1
