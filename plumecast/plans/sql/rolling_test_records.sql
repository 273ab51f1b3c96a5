-- uses: stored_tracks
SELECT run_id, position, fold, station, target, last - unseen AS end_day, start, all_targets[:days - unseen] AS targets,
    [entries[:days - unseen] FOR entries IN all_covariates] AS dynamic_feat, cat,
    list_count(flatten(dynamic_feat)) = 3 * (days - unseen) AND list_count(cat) = 2 AS complete
FROM stored_tracks, (VALUES (1, 60), (2, 45), (3, 30)) AS folds(fold, unseen)
WHERE days > 75
