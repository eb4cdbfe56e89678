SELECT file_name, count(*) AS n_rows, count(DISTINCT (variable, time, lat, lon)) AS n_keys,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value < 0 AND NOT isnan(value)) AS n_negative,
       min(time) AS time_min, max(time) AS time_max,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       list_sort(list(DISTINCT variable)) AS variables
FROM grid_obs GROUP BY file_name
