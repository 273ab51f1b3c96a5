-- The readings with a station and a real day-first time; numbers that are not finite are null.
SELECT reading_id, station,
    try_strptime(date_text, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS ts,
    if(isfinite(no2), no2, NULL) AS no2, if(isfinite(o3), o3, NULL) AS o3,
    if(isfinite(pm10), pm10, NULL) AS pm10, if(isfinite(pm25), pm25, NULL) AS pm25
FROM readings
WHERE station IS NOT NULL AND year(ts) > 0
    AND regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d\d(:\d\d)?)?')
