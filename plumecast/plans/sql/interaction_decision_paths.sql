-- uses: interaction_dependence, load_attribution_bundles
SELECT bundle_id, day, feature_a, feature_b, row_number() OVER path::INT AS path_step, effect,
    base + sum(effect) OVER path AS running
FROM (
    SELECT *, round(avg(abs(effect)) OVER (PARTITION BY bundle_id, feature_a, feature_b), 9) AS strength
    FROM interaction_dependence
    WHERE day - DATE '2016-12-01' BETWEEN -10 AND 9
    QUALIFY bool_or(day = DATE '2016-12-01') OVER (PARTITION BY bundle_id)
) JOIN (SELECT bundle_id, arg_min(base, day) AS base FROM load_attribution_bundles GROUP BY bundle_id) USING (bundle_id)
WINDOW path AS (PARTITION BY bundle_id, day ORDER BY strength, feature_a, feature_b)
