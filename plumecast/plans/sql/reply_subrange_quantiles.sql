-- uses: usable_replies
WITH sampled AS (
    SELECT *, try_cast(prediction -> 'samples' AS DOUBLE[][]) AS paths
    FROM usable_replies
    WHERE regexp_full_match(prediction -> 'samples', '\[(,?\[[-+\d.eE,]+\])+\]')
), ranges AS (
    SELECT *, unnest(generate_series(from_horizon, len(paths[1])))::INT AS to_horizon
    FROM (SELECT * EXCLUDE (prediction), unnest(generate_series(1, len(paths[1])))::INT AS from_horizon FROM sampled)
    WHERE list_unique([len(path) FOR path IN paths]) = 1
), ordered AS (
    SELECT *, list_sort([list_avg(path[from_horizon:to_horizon]) * scale + center FOR path IN paths]) AS means,
        [(len(paths) - 1) * level FOR level IN [0.5 - confidence / 200, 0.5, 0.5 + confidence / 200]] AS places
    FROM ranges
)
SELECT reply_id, from_horizon, to_horizon, len(means)::INT AS n_paths, bounds[1] AS low, bounds[2] AS median, bounds[3] AS high
FROM (
    SELECT *, [means[floor(p)::INT + 1] * (1 - p % 1) + means[ceil(p)::INT + 1] * (p % 1) FOR p IN places] AS bounds
    FROM ordered
)
