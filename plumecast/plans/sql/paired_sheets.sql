-- The cells of a run's four sheets side by side.
-- uses: load_feature_sheets
SELECT run_id, position, day, max(value) FILTER (kind = 'target') AS scaled,
    max(value) FILTER (kind = 'covariate') AS covariate, max(value) FILTER (kind = 'od_label') AS od_label,
    max(value) FILTER (kind = 'joint_label') AS joint_label
FROM load_feature_sheets
GROUP BY ALL
