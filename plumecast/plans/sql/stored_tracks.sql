-- Each stored series with an entry for every day that its target sheet spans.
-- uses: load_series_metadata, sheet_lines, paired_sheets
SELECT run_id, position, station, target, [primary_cat, secondary_cat] AS cat, max(day) AS last, count(*) AS days,
    strftime(min(day), '%Y-%m-%d %H:%M:%S') AS start, list(scaled ORDER BY day) AS all_targets,
    [list(covariate ORDER BY day), list(od_label ORDER BY day), list(joint_label ORDER BY day)] AS all_covariates
FROM load_series_metadata
JOIN (
    SELECT run_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sheet_lines
    WHERE kind = 'target'
    GROUP BY run_id
) USING (run_id)
LEFT JOIN paired_sheets USING (run_id, position, day)
GROUP BY ALL
