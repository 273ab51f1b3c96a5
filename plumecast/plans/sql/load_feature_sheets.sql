-- uses: sheet_series, sheet_lines
SELECT run_id, kind, position, station, target, day,
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number), number, NULL) AS value
FROM (
    SELECT *, fields[position + 2] AS cell, try_cast(cell AS DOUBLE) AS number
    FROM sheet_series JOIN sheet_lines USING (run_id, kind)
)
