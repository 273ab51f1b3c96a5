-- uses: interaction_entries
SELECT bundle_id, day, feature_a, feature_b, value_a, value_b, if(feature_a = feature_b, entry, 2 * entry) AS effect
FROM interaction_entries
WHERE feature_a <= feature_b
