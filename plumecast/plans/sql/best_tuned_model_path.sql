-- uses: job_metrics
SELECT deployment_id, tuning_job, count(*) OVER search AS n_trials, job_name, objective, metric_value AS objective_value,
    output_path || '/' || job_name || '/output/model.tar.gz' AS model_path
FROM training_jobs JOIN job_metrics USING (job_name)
WHERE tuning_job IS NOT NULL AND status = 'Completed' AND metric_name = objective
WINDOW search AS (PARTITION BY deployment_id, tuning_job)
QUALIFY row_number() OVER (search ORDER BY metric_value, created_at, job_name) = 1
