WITH lines AS (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT upload_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_uploads)
), split AS (
    SELECT *, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)
    ] AS fields
    FROM lines
), picked AS (
    SELECT upload_id, body.line_no,
        [body.fields[list_position(head.fields, title)] FOR title IN ['Date', 'Station', 'NO2', 'O3', 'PM10', 'PM2.5']] AS cells
    FROM split AS body JOIN split AS head USING (upload_id)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields)
        AND len(regexp_extract_all(body.line, '"')) % 2 = 0
), typed AS (
    SELECT *, try_strptime(cells[1], ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS ts, [
        if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL)
        FOR cell IN cells[3:]
    ] AS numbers
    FROM picked
)
SELECT upload_id, line_no, cells[2] AS station, ts,
    numbers[1] AS no2, numbers[2] AS o3, numbers[3] AS pm10, numbers[4] AS pm25
FROM typed
WHERE station != '' AND year(ts) > 0 AND regexp_full_match(cells[1], '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d\d(:\d\d)?)?')
