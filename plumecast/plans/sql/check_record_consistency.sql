-- uses: channel_records
WITH models AS (
    SELECT dataset_id, arg_min(len(covariates), line_no) AS n_covariates, arg_min(len(categories), line_no) AS n_categories
    FROM channel_records
    WHERE readable AND channel = 'train'
    GROUP BY dataset_id
), tested AS (
    SELECT dataset_id, channel, line_no, unnest(if(NOT readable, ['unreadable'], [
        if(len(covariates) != n_covariates, 'covariate_count', NULL),
        if(len(categories) != n_categories, 'category_count', NULL),
        if(true IN [json_type(row) != 'ARRAY' OR json_array_length(row) != len(targets) FOR row IN covariates],
            'covariate_length', NULL),
        if(false IN [
            coalesce(isfinite(try_cast(entry::VARCHAR AS DOUBLE)), false)
            FOR entry IN flatten([json_extract(row, '$[*]') FOR row IN covariates])
        ], 'covariate_missing', NULL)
    ])) AS problem
    FROM channel_records LEFT JOIN models USING (dataset_id)
)
SELECT * FROM tested WHERE problem IS NOT NULL
