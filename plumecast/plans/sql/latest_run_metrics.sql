-- uses: job_metrics
SELECT deployment_id, job_name, created_at, max(metric_value) FILTER (metric_name = 'test:mean_wQuantileLoss') AS mean_wql,
    max(metric_value) FILTER (metric_name = 'train:final_loss') AS train_loss,
    max(metric_value) FILTER (metric_name = 'test:RMSE') AS rmse
FROM (
    SELECT *
    FROM training_jobs
    WHERE status = 'Completed' AND contains(job_name, 'forecaster-train')
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY created_at DESC, job_name DESC) = 1
)
LEFT JOIN job_metrics USING (job_name)
GROUP BY ALL
