-- uses: enclosing_knots, targets
SELECT station, target, target || '_' || station AS series_name, place AS primary_cat, count(value) AS n_values,
    min(day0) AS first_day, max(day1) AS last_day, count(*) FILTER (day1 > day0) AS gap_days,
    greatest(max(day1 - day0 - 1), 0) AS longest_gap
FROM enclosing_knots JOIN targets USING (target)
GROUP BY ALL
