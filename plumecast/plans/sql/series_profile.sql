-- uses: daily_series_grid
WITH cells AS (
    SELECT *, round(value, 9) AS level, value - avg(value) OVER (PARTITION BY station, target) AS deviation,
        count(value) OVER (PARTITION BY station, target, level) AS frequency
    FROM daily_series_grid
)
SELECT station, target, count(value) AS n_values, count(*) - count(value) AS n_missing,
    count(DISTINCT level) AS n_distinct, count(*) FILTER (level = 0) AS n_zeros,
    first(level ORDER BY frequency DESC, level) AS mode, avg(value) AS mean, stddev_samp(value) AS sd,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum,
    if(sd >= 1e-9, avg(pow(deviation, 3)) / pow(var_pop(value), 1.5), NULL) AS skewness,
    if(sd >= 1e-9, avg(pow(deviation, 4)) / pow(var_pop(value), 2) - 3, NULL) AS kurtosis
FROM cells
GROUP BY station, target
