-- uses: daily_series_grid
WITH checked AS (
    SELECT request_id, confidence, count(value) FILTER (day BETWEEN context_start AND forecast_day) AS selected, CASE
        WHEN count(value) = 0 THEN 'unknown_series'
        WHEN (confidence > 50 AND confidence < 100) IS NOT true THEN 'bad_confidence'
        WHEN (forecast_day BETWEEN max(day) - 44 AND max(day)) IS NOT true THEN 'bad_forecast_day'
        WHEN (context_start BETWEEN min(day) AND max(day) - 135) IS NOT true THEN 'bad_context_start'
        ELSE 'ok'
    END AS status
    FROM forecast_requests LEFT JOIN daily_series_grid USING (station, target)
    GROUP BY request_id, confidence, context_start, forecast_day
)
SELECT request_id, status, if(status = 'ok', 0.5 - confidence / 200, NULL) AS low_level,
    if(status = 'ok', 0.5 + confidence / 200, NULL) AS high_level, if(status = 'ok', selected, NULL) AS n_values
FROM checked
