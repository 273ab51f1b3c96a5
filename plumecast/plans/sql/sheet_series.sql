-- The series that each stored sheet names in its header.
SELECT run_id, kind, position, if(contains(name, '_'), name[strpos(name, '_') + 1:], NULL) AS station,
    split_part(name, '_', 1) AS target
FROM (
    SELECT run_id, kind, regexp_replace(unnest(names), '_dynamicFeat$', '') AS name,
        (generate_subscripts(names, 1) - 1)::INT AS position
    FROM (SELECT *, string_split(string_split(content, chr(10))[1], ',')[2:] AS names FROM feature_files)
    WHERE kind IN ('target', 'covariate', 'od_label', 'joint_label')
)
