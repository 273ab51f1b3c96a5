-- uses: daily_series_grid
SELECT fold, count(DISTINCT station) AS n_stations, count(DISTINCT (station, target)) AS n_series,
    count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day, max(day) + 15 AS extended_end,
    max(day) - 60 AS train_end, max(day) - 60 + 15 * fold AS fold_end, max(day) - 44 AS first_forecast_day,
    max(day) - 135 AS last_context_start
FROM daily_series_grid, (VALUES (1), (2), (3)) AS folds(fold)
GROUP BY fold
