-- uses: load_attribution_bundles
SELECT bundle_id, day, feature, row_number() OVER path::INT AS path_step, phi, base + sum(phi) OVER path AS running
FROM (
    SELECT *, round(avg(abs(phi)) OVER (PARTITION BY bundle_id, feature), 9) AS importance
    FROM load_attribution_bundles
    WHERE day - DATE '2016-12-01' BETWEEN -10 AND 9
    QUALIFY bool_or(day = DATE '2016-12-01') OVER (PARTITION BY bundle_id)
)
WINDOW path AS (PARTITION BY bundle_id, day ORDER BY importance, feature)
