-- uses: load_attribution_bundles, interaction_entries
WITH partners AS (
    SELECT bundle_id, feature_a AS feature, first(feature_b ORDER BY strength DESC, feature_b) AS partner
    FROM (SELECT bundle_id, feature_a, feature_b, round(avg(abs(entry)), 9) AS strength FROM interaction_entries GROUP BY ALL)
    WHERE feature_a != feature_b
    GROUP BY ALL
)
SELECT bundle_id, day, feature, feature_value, phi, partner, partner_value
FROM load_attribution_bundles
LEFT JOIN partners USING (bundle_id, feature)
LEFT JOIN (SELECT bundle_id, day, feature AS partner, feature_value AS partner_value FROM load_attribution_bundles)
    USING (bundle_id, day, partner)
