-- uses: daily_series_grid
SELECT station, target, day, value, if(count(value) OVER week = 7, sum(value) OVER week, NULL) AS rolling_sum,
    pow(rolling_sum / 7, 2) AS rolling_power, lead(value) OVER (PARTITION BY station, target ORDER BY day) AS next_value
FROM daily_series_grid
WINDOW week AS (PARTITION BY station, target ORDER BY day ROWS 6 PRECEDING)
