-- uses: usable_replies
WITH lists AS (
    SELECT *, [round(try_cast(key AS DOUBLE), 4) FOR key IN json_keys(prediction, '$.quantiles')] AS levels,
        [entries::DOUBLE[] FOR entries IN json_extract(prediction, '$.quantiles.*')] AS lists
    FROM usable_replies
)
SELECT reply_id, horizon, request_id, station, target, forecast_day + horizon AS day,
    lists[list_position(levels, round(0.5 - confidence / 200, 4))][horizon] * scale + center AS low,
    lists[list_position(levels, 0.5)][horizon] * scale + center AS median,
    lists[list_position(levels, round(0.5 + confidence / 200, 4))][horizon] * scale + center AS high
FROM (SELECT *, unnest(generate_series(1, list_max([len(entries) FOR entries IN lists])))::INT AS horizon FROM lists)
