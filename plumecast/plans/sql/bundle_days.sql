-- One row per sound bundle and day.
-- uses: sound_bundles
SELECT bundle_id, station, target, names, has_interactions, first_day + (generate_subscripts(bases, 1) - 1)::INT AS day,
    unnest(bases) AS base, unnest(phis) AS phis, unnest(data) AS data, unnest(if(has_interactions, cube, NULL)) AS matrix
FROM sound_bundles
