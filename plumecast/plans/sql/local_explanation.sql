-- uses: load_attribution_bundles
SELECT bundle_id, station, target, feature, feature_value, phi, base,
    base + sum(phi) OVER (PARTITION BY bundle_id) AS prediction, ['down', 'none', 'up'][sign(phi) + 2] AS direction,
    row_number() OVER (PARTITION BY bundle_id ORDER BY abs(phi) DESC, feature)::INT AS place
FROM load_attribution_bundles
WHERE day = DATE '2016-12-01'
