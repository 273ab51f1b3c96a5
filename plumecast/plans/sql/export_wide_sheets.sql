-- uses: daily_series_grid
SELECT station, target, day, target || '_' || station AS series_name, value
FROM daily_series_grid
