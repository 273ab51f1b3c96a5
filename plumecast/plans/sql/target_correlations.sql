-- uses: daily_series_grid
WITH pairs AS (
    SELECT station, a.target AS target_a, b.target AS target_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM daily_series_grid AS a JOIN daily_series_grid AS b USING (station, day)
    WHERE a.target < b.target
), ranked AS (
    SELECT *,
        rank() OVER (pair ORDER BY round(x, 9)) - rank() OVER (pair ORDER BY round(x, 9) DESC) AS centered_rank_x,
        rank() OVER (pair ORDER BY round(y, 9)) - rank() OVER (pair ORDER BY round(y, 9) DESC) AS centered_rank_y,
        count(x) OVER pair >= 3 AND least(stddev_pop(x) OVER pair, stddev_pop(y) OVER pair) >= 1e-9 AS is_defined
    FROM pairs
    WINDOW pair AS (PARTITION BY station, target_a, target_b)
)
SELECT station, target_a, target_b, count(x) AS n, corr(x, y) FILTER (is_defined) AS pearson,
    corr(centered_rank_x, centered_rank_y) FILTER (is_defined AND x IS NOT NULL) AS spearman,
    1 - pearson * pearson AS distance
FROM ranked
GROUP BY station, target_a, target_b
