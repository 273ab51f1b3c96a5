-- Every grid cell with the nearest days that have a value, at or before it and at or after it.
-- uses: daily_series_grid
SELECT station, target, day, value,
    max(if(value IS NULL, NULL, day)) OVER past AS day0, last_value(value IGNORE NULLS) OVER past AS value0,
    min(if(value IS NULL, NULL, day)) OVER future AS day1, last_value(value IGNORE NULLS) OVER future AS value1
FROM daily_series_grid
WINDOW past AS (PARTITION BY station, target ORDER BY day), future AS (PARTITION BY station, target ORDER BY day DESC)
