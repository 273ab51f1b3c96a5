-- uses: load_series_metadata, paired_sheets
SELECT run_id, position, station, target, day, scaled * scale + center AS value, covariate,
    (od_label - mean) / if(sd < 1e-9, 1, sd) AS od_standardized, joint_label
FROM load_series_metadata
JOIN (
    SELECT DISTINCT run_id, day FROM paired_sheets QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY day DESC) <= 200
) USING (run_id)
LEFT JOIN paired_sheets USING (run_id, position, day)
LEFT JOIN (
    SELECT run_id, position, avg(od_label) AS mean, stddev_pop(od_label) AS sd FROM paired_sheets GROUP BY ALL
) USING (run_id, position)
