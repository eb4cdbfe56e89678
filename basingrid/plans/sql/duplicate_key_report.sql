WITH c AS (
  SELECT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         file_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs
)
SELECT variable, time, lat, lon, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT value) AS n_values, count(DISTINCT value) > 1 AS conflict,
       list_sort(list(DISTINCT file_name)) AS files
FROM c GROUP BY variable, time, lat, lon HAVING count(*) > 1
