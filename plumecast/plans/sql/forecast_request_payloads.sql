-- uses: stored_tracks
SELECT run_id, position, station, target, last - 59 AS forecast_day, start, all_targets[:days - 59] AS targets,
    [entries[:days - 44] FOR entries IN all_covariates] AS dynamic_feat, cat,
    list_count(flatten(dynamic_feat)) = 3 * (days - 44) AND list_count(cat) = 2 AS complete
FROM stored_tracks
WHERE days > 59
