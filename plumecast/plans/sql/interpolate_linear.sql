-- uses: enclosing_knots
SELECT station, target, day, value, coalesce(value, value0 + (value1 - value0) * (day - day0) / (day1 - day0)) AS filled
FROM enclosing_knots
