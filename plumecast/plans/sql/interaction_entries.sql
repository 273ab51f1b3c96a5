-- Every entry of every interaction matrix.
-- uses: bundle_days
SELECT bundle_id, station, target, day, feature_a, unnest(names) AS feature_b, value_a, unnest(data) AS value_b,
    unnest(entries) AS entry
FROM (SELECT *, unnest(names) AS feature_a, unnest(data) AS value_a, unnest(matrix) AS entries FROM bundle_days)
WHERE has_interactions
