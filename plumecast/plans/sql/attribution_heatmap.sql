-- uses: load_attribution_bundles, global_feature_importance
SELECT bundle_id, day, list(feature ORDER BY place) AS features, list(phi ORDER BY place) AS phis, base,
    base + sum(phi) AS prediction
FROM load_attribution_bundles JOIN global_feature_importance USING (bundle_id, feature)
GROUP BY bundle_id, day, base
