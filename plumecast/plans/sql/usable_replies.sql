-- Each reply that has lists of numbers as quantiles and answers a valid request for a known series.
-- uses: robust_scaler_fit
SELECT reply_id, request_id, station, target, forecast_day, confidence, center, scale, prediction
FROM (SELECT DISTINCT reply_id, request_id, try_cast(body AS JSON) -> '$.predictions[0]' AS prediction FROM forecast_replies)
JOIN forecast_requests USING (request_id)
JOIN robust_scaler_fit USING (station, target)
WHERE forecast_day IS NOT NULL AND confidence > 50 AND confidence < 100 AND center IS NOT NULL
    AND json_type(prediction, '$.quantiles') = 'OBJECT'
    AND false NOT IN [regexp_full_match(entries, '\[[-+\d.eE,]*\]') FOR entries IN json_extract(prediction, '$.quantiles.*')]
