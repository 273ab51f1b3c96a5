-- uses: recurrent_tensors
SELECT job_name, tensor_name, step, kind, len(finite) AS n, size - len(finite) AS n_bad, list_avg(finite) AS mean,
    list_var_pop(finite) AS variance, list_min(finite) AS minimum, list_max(finite) AS maximum
FROM recurrent_tensors
