-- uses: daily_series_grid
SELECT freq, station, target, if(freq = 'W', day + (7 - isodow(day))::INT, last_day(day)) AS period_end,
    sum(value * n) / sum(n) AS value, sum(n)::BIGINT AS n
FROM daily_series_grid, (VALUES ('W'), ('M')) AS frequencies(freq)
GROUP BY ALL
