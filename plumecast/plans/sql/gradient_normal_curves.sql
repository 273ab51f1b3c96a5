-- uses: tensor_step_stats
SELECT job_name, tensor_name, step, point::INT AS point, minimum + point * (maximum - minimum) / 500 AS x,
    exp(-pow(x - mean, 2) / (2 * variance)) / sqrt(2 * pi() * variance) AS density
FROM tensor_step_stats, range(500) AS points(point)
WHERE kind = 'gradient' AND step > 0 AND maximum > minimum
