-- uses: publish_forecast_replies, daily_series_grid
SELECT reply_id, horizon, station, target, day, low, median, high, value AS actual,
    if(low + high IS NULL, NULL, round(value, 9) BETWEEN round(low, 9) AND round(high, 9)) AS inside
FROM publish_forecast_replies JOIN daily_series_grid USING (station, target, day)
