-- uses: daily_series_grid, robust_scaler_fit
SELECT station, target, day, value, if(abs(robust) < 1e-9, 0, robust) AS robust_scaled,
    if(abs(standard) < 1e-9, 0, standard) AS standard_scaled
FROM (
    SELECT *, (value - center) / scale AS robust, (value - mean) / if(sd < 1e-9, 1, sd) AS standard
    FROM daily_series_grid
    JOIN robust_scaler_fit USING (station, target)
    JOIN (SELECT station, target, avg(value) AS mean, stddev_pop(value) AS sd FROM daily_series_grid GROUP BY ALL)
        USING (station, target)
)
