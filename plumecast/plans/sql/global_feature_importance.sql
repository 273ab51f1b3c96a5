-- uses: load_attribution_bundles
SELECT *, row_number() OVER (PARTITION BY bundle_id ORDER BY round(importance, 9) DESC, feature)::INT AS place
FROM (SELECT bundle_id, station, target, feature, avg(abs(phi)) AS importance FROM load_attribution_bundles GROUP BY ALL)
