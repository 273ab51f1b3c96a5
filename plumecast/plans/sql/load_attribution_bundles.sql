-- uses: bundle_days
SELECT bundle_id, station, target, day, unnest(names) AS feature, unnest(data) AS feature_value, unnest(phis) AS phi,
    base, has_interactions
FROM bundle_days
