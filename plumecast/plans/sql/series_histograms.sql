-- uses: daily_series_grid
WITH ranged AS (
    SELECT *, min(value) OVER series AS minimum, max(value) OVER series - minimum AS spread, spread / 50 AS width
    FROM daily_series_grid
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY station, target)
)
SELECT station, target, bin, minimum + bin * width AS bin_start, minimum + bin * width + width AS bin_end, count(*) AS n
FROM (SELECT *, if(spread < 1e-9, 0, least(floor(round((value - minimum) / width, 6)), 49))::INT AS bin FROM ranged)
GROUP BY ALL
