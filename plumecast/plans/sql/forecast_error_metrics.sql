-- uses: forecast_vs_actual, usable_replies
SELECT station, target, count(*) AS n, sqrt(avg(pow(median - actual, 2))) AS rmse,
    2 * sum(
        greatest(q * (actual - low), (q - 1) * (actual - low)) + abs(actual - median) / 2
            + greatest((1 - q) * (actual - high), -q * (actual - high))
    ) / 3 / nullif(sum(abs(actual)), 0) AS mean_wql,
    avg(inside::INT) AS coverage
FROM forecast_vs_actual JOIN (SELECT reply_id, 0.5 - confidence / 200 AS q FROM usable_replies) USING (reply_id)
WHERE actual + low + median + high IS NOT NULL
GROUP BY ALL
