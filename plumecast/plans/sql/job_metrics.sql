-- The first entry of each name in a job's final metrics, where it is finite.
SELECT job_name, metric_name, metric_value
FROM (
    SELECT job_name, unnest(final_metrics, recursive := true), generate_subscripts(final_metrics, 1) AS entry
    FROM training_jobs
)
QUALIFY row_number() OVER (PARTITION BY job_name, metric_name ORDER BY entry) = 1 AND isfinite(metric_value)
