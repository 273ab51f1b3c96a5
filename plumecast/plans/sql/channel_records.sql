-- The parts of each train and test line, as JSON.
SELECT dataset_id, channel, line_no, try_strptime(document ->> 'start', '%Y-%m-%d %H:%M:%S') AS start,
    coalesce(
        json_type(document, '$.target') = 'ARRAY' AND year(start) > 0
            AND regexp_full_match(document ->> 'start', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
        false
    ) AS readable,
    document -> '$.target[*]' AS targets,
    coalesce(document -> 'dynamic_feat', document -> 'feat_dynamic_real', '[]') -> '$[*]' AS covariates,
    coalesce(document -> 'cat', document -> 'feat_static_cat', '[]') -> '$[*]' AS categories
FROM (SELECT *, try_cast(line AS JSON) AS document FROM channel_lines)
