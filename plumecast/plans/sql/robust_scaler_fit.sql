-- uses: daily_series_grid
SELECT * EXCLUDE (spread), if(spread < 1e-9, 1, spread) AS scale
FROM (
    SELECT station, target, count(value) AS n_values, median(value) AS center,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
    FROM daily_series_grid
    GROUP BY ALL
)
