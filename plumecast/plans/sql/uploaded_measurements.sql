-- One row per finite measurement in the good lines of the uploads.
-- uses: ingest_csv_uploads, targets
SELECT upload_id, line_no, target, station, ts, [no2, o3, pm10, pm25][place + 1] AS value
FROM ingest_csv_uploads, targets
WHERE value IS NOT NULL
