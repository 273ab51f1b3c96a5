-- uses: job_metrics
SELECT deployment_id, model_name, job_name, metric_value AS rmse, coalesce(metric_value < 1, false) AS promoted
FROM (
    SELECT *, strpos(model_data_url, output_path || '/') AS start,
        if(start > 0, split_part(model_data_url[start + length(output_path) + 1:], '/', 1), NULL) AS job_name
    FROM saved_models
    WHERE contains(model_name, 'forecaster')
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY created_at DESC, model_name DESC) = 1
)
LEFT JOIN (SELECT * FROM job_metrics WHERE metric_name = 'test:RMSE') USING (job_name)
