-- uses: daily_series_grid
SELECT station, count(*) AS n_days, sum(4 - known)::BIGINT AS missing_cells, count(*) FILTER (known = 4) AS complete_days,
    count(*) FILTER (known = 0) AS empty_days,
    count(*) FILTER (known > 0) - count(DISTINCT line) FILTER (known > 0) AS duplicate_days
FROM (
    SELECT station, day, count(value) AS known, list(round(value, 9) ORDER BY target) AS line
    FROM daily_series_grid
    GROUP BY ALL
)
GROUP BY station
