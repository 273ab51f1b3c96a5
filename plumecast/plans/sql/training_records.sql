-- uses: stored_tracks
SELECT run_id, position, station, target, start, all_targets[:days - 75] AS targets,
    [entries[:days - 75] FOR entries IN all_covariates] AS dynamic_feat, cat,
    list_count(flatten(dynamic_feat)) = 3 * (days - 75) AND list_count(cat) = 2 AS complete
FROM stored_tracks
WHERE days > 75
