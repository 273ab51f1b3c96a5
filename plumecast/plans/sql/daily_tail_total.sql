-- uses: daily_series_grid, tail_scores
SELECT *, coalesce(total > quantile_cont(total, 0.95) OVER () + 1e-6, false) AS is_outlier
FROM (
    SELECT day, count(score) AS n_series, sum(score) AS total
    FROM daily_series_grid LEFT JOIN tail_scores USING (station, target, day)
    GROUP BY day
)
