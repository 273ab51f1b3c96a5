-- uses: interpolate_linear
WITH levels AS (
    SELECT *, round(filled, 9) AS level, level - avg(level) OVER series AS deviation, median(filled) OVER series AS center,
        quantile_cont(filled, 0.75) OVER series - quantile_cont(filled, 0.25) OVER series AS spread
    FROM interpolate_linear
    WHERE filled IS NOT NULL
    WINDOW series AS (PARTITION BY station, target)
), shares AS (
    SELECT station, target, day, (filled - center) / if(spread < 1e-9, 1, spread) AS scaled,
        -ln(cume_dist() OVER (series ORDER BY level)) AS l, -ln(cume_dist() OVER (series ORDER BY level DESC)) AS r,
        avg(pow(deviation, 3)) OVER series / nullif(pow(var_pop(level) OVER series, 1.5), 0) AS skew
    FROM levels
    WINDOW series AS (PARTITION BY station, target)
), labelled AS (
    SELECT *, greatest(CASE WHEN skew > 1e-9 THEN r WHEN skew < -1e-9 THEN l ELSE l + r END, (l + r) / 2) AS score,
        if(score > quantile_cont(score, 0.95) OVER (PARTITION BY station, target) + 1e-9, score, 0) AS label
    FROM shares
)
SELECT station, target, day, filled, if(abs(scaled) < 1e-9, 0, scaled) AS scaled, score, label,
    if(count(score) OVER recent = 3, avg(score) OVER recent, NULL) AS score_smooth,
    if(count(score) OVER recent = 3, avg(label) OVER recent, 0) AS label_smooth
FROM interpolate_linear LEFT JOIN labelled USING (station, target, day)
WINDOW recent AS (PARTITION BY station, target ORDER BY day ROWS 2 PRECEDING)
