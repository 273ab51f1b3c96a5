-- Each dump of a recurrent layer's weights or gradients once, with its finite elements.
SELECT DISTINCT job_name, tensor_name, step, if(contains(tensor_name, 'gradient'), 'gradient', 'weight') AS kind,
    coalesce(len(elements), 0) AS size, [element FOR element IN coalesce(elements, []) IF isfinite(element)] AS finite
FROM tensor_dumps
WHERE contains(tensor_name, 'lstm') AND regexp_matches(tensor_name, 'gradient|weight')
