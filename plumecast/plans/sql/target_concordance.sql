-- uses: daily_series_grid
WITH paired AS (
    SELECT station, a.target AS target_a, b.target AS target_b, day, round(a.value, 9) AS x, round(b.value, 9) AS y
    FROM daily_series_grid AS a JOIN daily_series_grid AS b USING (station, day)
    WHERE a.target < b.target
), known AS (
    SELECT * FROM paired WHERE x + y IS NOT NULL
), moves AS (
    SELECT station, target_a, target_b, sign(later.x - earlier.x) AS dx, sign(later.y - earlier.y) AS dy
    FROM known AS earlier JOIN known AS later USING (station, target_a, target_b)
    WHERE earlier.day < later.day
)
SELECT station, target_a, target_b, n,
    count(*) FILTER (dx * dy > 0) AS concordant, count(*) FILTER (dx * dy < 0) AS discordant,
    count(*) FILTER (dx = 0) AS ties_a, count(*) FILTER (dy = 0) AS ties_b,
    (concordant - discordant) / nullif(sqrt((count(dx) - ties_a) * (count(dx) - ties_b)), 0) AS tau_b
FROM (SELECT station, target_a, target_b, count(x + y) AS n FROM paired GROUP BY ALL)
LEFT JOIN moves USING (station, target_a, target_b)
GROUP BY station, target_a, target_b, n
