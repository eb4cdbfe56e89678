SELECT file_name, variable, time, lat, lon,
       CASE WHEN value IS NULL OR isnan(value) THEN -99.0 ELSE value END AS value, loaded_at
FROM grid_obs
