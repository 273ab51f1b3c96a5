-- uses: measurements, uploaded_measurements
SELECT station, target, ts::DATE AS day, avg(value) AS value, count(*) AS n
FROM (SELECT * FROM measurements UNION ALL BY NAME SELECT * FROM uploaded_measurements)
GROUP BY ALL
