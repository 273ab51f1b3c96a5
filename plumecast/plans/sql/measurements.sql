-- One row per finite measurement of a target.
-- uses: observations, targets
SELECT reading_id, station, target, ts, [no2, o3, pm10, pm25][place + 1] AS value
FROM observations, targets
WHERE value IS NOT NULL
