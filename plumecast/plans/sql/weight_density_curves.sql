-- uses: recurrent_tensors
SELECT job_name, tensor_name, step, point::INT AS point, minimum + point * (maximum - minimum) / 500 AS x,
    avg(exp(-0.5 * pow((minimum + point * (maximum - minimum) / 500 - element) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM (
    SELECT * EXCLUDE (finite), unnest(finite) AS element
    FROM (
        SELECT *, list_min(finite) AS minimum, list_max(finite) AS maximum,
            list_stddev_samp(finite) * pow(len(finite), -0.2) AS h
        FROM recurrent_tensors
        WHERE kind = 'weight' AND step > 0 AND maximum > minimum
    )
), range(500) AS points(point)
GROUP BY ALL
