-- uses: daily_series_grid
SELECT request_id, day, value, coalesce(day BETWEEN context_start AND forecast_day, false) AS selected,
    if(selected, value, NULL) AS value_selected
FROM forecast_requests JOIN daily_series_grid USING (station, target)
