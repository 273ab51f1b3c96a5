-- The targets in their order.
SELECT * FROM (VALUES ('NO2', 0), ('O3', 1), ('PM10', 2), ('PM2.5', 3)) AS listed(target, place)
