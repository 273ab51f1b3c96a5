-- uses: daily_series_grid
WITH levels AS (
    SELECT *, round(value, 9) AS level, level - avg(level) OVER (PARTITION BY station, target) AS deviation
    FROM daily_series_grid
    WHERE value IS NOT NULL
), shares AS (
    SELECT station, target, day,
        cume_dist() OVER (series ORDER BY level) AS left_share, cume_dist() OVER (series ORDER BY level DESC) AS right_share,
        avg(pow(deviation, 3)) OVER series / nullif(pow(var_pop(level) OVER series, 1.5), 0) AS skew
    FROM levels
    WINDOW series AS (PARTITION BY station, target)
)
SELECT * EXCLUDE (skew), greatest(
    -ln(CASE WHEN skew > 1e-9 THEN right_share WHEN skew < -1e-9 THEN left_share ELSE left_share * right_share END),
    -ln(left_share * right_share) / 2
) AS score
FROM shares
