-- uses: observations, targets, measurements
SELECT station, target, day, avg(value) AS value, count(value) AS n
FROM (
    SELECT station, target, day
    FROM (SELECT DISTINCT station FROM observations), targets,
        (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM observations)
)
LEFT JOIN (SELECT *, ts::DATE AS day FROM measurements) USING (station, target, day)
GROUP BY ALL
