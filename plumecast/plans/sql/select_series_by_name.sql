-- uses: export_wide_sheets
SELECT *
FROM export_wide_sheets
WHERE regexp_matches(series_name, 'NO2_|PM10_') AND NOT regexp_matches(series_name, '_b')
    AND day BETWEEN DATE '2017-01-01' AND DATE '2019-11-17' AND value IS NOT NULL
