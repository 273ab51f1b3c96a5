-- The explanation files whose lists hold only numbers and fit each other.
WITH parts AS (
    SELECT *, json_extract(document, '$.shap_feature_names[*]') AS quoted_names, [
        if(regexp_full_match(part, '[-+\d.eE,\[\]]*'), part, NULL)
        FOR part IN json_extract(document, ['shap_base_values', 'shap_values', 'shap_data', 'shap_interaction_values'])
    ] AS lists
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM attribution_bundles)
), typed AS (
    SELECT bundle_id, station, target, first_day, [name ->> '$' FOR name IN quoted_names IF name LIKE '"%'] AS names,
        try_cast(lists[1] AS DOUBLE[]) AS bases, try_cast(lists[2] AS DOUBLE[][]) AS phis,
        try_cast(lists[3] AS DOUBLE[][]) AS data, try_cast(lists[4] AS DOUBLE[][][]) AS cube,
        len(quoted_names) AS f, len(bases) AS n
    FROM parts
)
SELECT *, coalesce(
    [[list_count(row) + len(row) FOR row IN matrix] FOR matrix IN cube] = repeat([repeat([2 * f], f)], n), false
) AS has_interactions
FROM typed
WHERE f > 0 AND list_unique(names) = f AND n > 0 AND list_count(bases) = n
    AND [list_count(row) = f AND len(row) = f FOR row IN phis] = repeat([true], n)
    AND [list_count(row) = f AND len(row) = f FOR row IN data] = repeat([true], n)
