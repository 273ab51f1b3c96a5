-- uses: measurements
SELECT station, target, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS center,
    quantile_cont(value, 0.75) AS q3, if(q3 - q1 < 1e-9, 1, q3 - q1) AS scale
FROM measurements
GROUP BY station, target
