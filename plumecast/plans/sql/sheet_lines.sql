-- The first well-formed line of each day in each stored sheet.
SELECT run_id, kind, try_cast(fields[1] AS DATE) AS day, fields
FROM (
    SELECT run_id, kind, len(string_split(lines[1], ',')) AS width, string_split(unnest(lines), ',') AS fields,
        generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM feature_files)
    WHERE kind IN ('target', 'covariate', 'od_label', 'joint_label')
)
WHERE line_no > 1 AND len(fields) = width AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND year(day) > 0
QUALIFY row_number() OVER (PARTITION BY run_id, kind, day ORDER BY line_no) = 1
