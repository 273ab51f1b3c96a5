-- uses: interpolate_linear, targets
WITH whole_days AS (
    SELECT * FROM interpolate_linear QUALIFY count(filled) OVER (PARTITION BY station, day) = 4
), pairs AS (
    SELECT station, a.target AS feature_a, b.target AS feature_b,
        if(least(stddev_pop(a.filled), stddev_pop(b.filled)) < 1e-9, 1, 1 - pow(corr(a.filled, b.filled), 2)) AS distance
    FROM whole_days AS a JOIN whole_days AS b USING (station, day)
    WHERE a.target < b.target
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT station, target,
    row_number() OVER (PARTITION BY station, target ORDER BY round(distance, 9), feature_a, feature_b)::INT AS merge_no,
    if(merge_no = 1, feature_a || ',' || feature_b,
        array_to_string([name FOR name IN ['NO2', 'O3', 'PM10', 'PM2.5'] IF name != target], ',')) AS members,
    distance
FROM pairs JOIN targets ON target NOT IN (feature_a, feature_b)
QUALIFY merge_no <= 2
