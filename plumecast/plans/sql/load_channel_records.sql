-- uses: channel_records
WITH entries AS (
    SELECT dataset_id, channel, line_no, start::DATE + (generate_subscripts(targets, 1) - 1)::INT AS day, [
        unnest(targets), unnest(covariates[1] -> '$[*]'), unnest(covariates[2] -> '$[*]'), unnest(covariates[3] -> '$[*]'),
        categories[1], categories[2]
    ]::VARCHAR[] AS texts
    FROM channel_records
    WHERE readable
)
SELECT dataset_id, channel, line_no, day, numbers[1] AS value, numbers[2] AS covariate, numbers[3] AS od_label,
    numbers[4] AS joint_label, try_cast(trunc(numbers[5]) AS INT) AS primary_cat,
    try_cast(trunc(numbers[6]) AS INT) AS secondary_cat
FROM (SELECT *, [if(isfinite(number), number, NULL) FOR number IN try_cast(texts AS DOUBLE[])] AS numbers FROM entries)
WHERE day IS NOT NULL
