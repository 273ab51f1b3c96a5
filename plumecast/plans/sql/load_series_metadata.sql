-- uses: sheet_series
WITH entries AS (
    SELECT run_id, name, try_cast(unnest(items)::VARCHAR AS DOUBLE) AS number, generate_subscripts(items, 1) - 1 AS position
    FROM (
        SELECT run_id, name, json_extract(try_cast(content AS JSON), '$.' || name) -> '$[*]' AS items
        FROM feature_files
        JOIN (
            VALUES ('categories', 'primary_cat'), ('categories', 'secondary_cat'), ('scaler', 'center'), ('scaler', 'scale')
        ) AS lists(kind, name) USING (kind)
    )
)
SELECT run_id, position, station, target,
    try_cast(trunc(max(number) FILTER (name = 'primary_cat')) AS INT) AS primary_cat,
    try_cast(trunc(max(number) FILTER (name = 'secondary_cat')) AS INT) AS secondary_cat,
    max(number) FILTER (name = 'center') AS center, max(number) FILTER (name = 'scale') AS scale
FROM sheet_series LEFT JOIN (SELECT * FROM entries WHERE isfinite(number)) USING (run_id, position)
WHERE kind = 'target'
GROUP BY ALL
