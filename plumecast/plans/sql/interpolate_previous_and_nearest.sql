-- uses: enclosing_knots
SELECT station, target, day, value, if(day0 <= day1, value0, NULL) AS filled_previous,
    if(day0 <= day1, if(day - day0 <= day1 - day, value0, value1), NULL) AS filled_nearest
FROM enclosing_knots
