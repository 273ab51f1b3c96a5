-- uses: scale_series, targets
SELECT station, target, day AS origin, place AS primary_cat,
    list(robust_scaled) OVER (series ROWS 89 PRECEDING) AS context,
    list(robust_scaled) OVER (series ROWS BETWEEN 1 FOLLOWING AND 15 FOLLOWING) AS future
FROM scale_series JOIN targets USING (target)
WINDOW series AS (PARTITION BY station, target ORDER BY day)
QUALIFY value IS NOT NULL AND day BETWEEN min(day) OVER () + 89 AND max(day) OVER () - 75
