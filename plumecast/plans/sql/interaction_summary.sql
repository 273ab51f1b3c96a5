-- uses: interaction_dependence
SELECT *, row_number() OVER (PARTITION BY bundle_id ORDER BY round(strength, 9) DESC, feature_a, feature_b)::INT AS place
FROM (
    SELECT bundle_id, station, target, feature_a, feature_b, feature_a = feature_b AS is_main, avg(abs(effect)) AS strength
    FROM interaction_dependence JOIN attribution_bundles USING (bundle_id)
    GROUP BY ALL
)
