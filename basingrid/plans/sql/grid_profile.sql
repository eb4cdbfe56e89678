SELECT file_name,
       min(lon::DOUBLE) AS lon_min, max(lon::DOUBLE) AS lon_max,
       min(lat::DOUBLE) AS lat_min, max(lat::DOUBLE) AS lat_max,
       CASE WHEN min(lon::DOUBLE) >= 0 AND max(lon::DOUBLE) > 180 THEN '0..360' ELSE '-180..180' END AS lon_convention,
       count(DISTINCT lat) AS n_lat, count(DISTINCT lon) AS n_lon,
       CASE WHEN count(DISTINCT lat) > 1 THEN (max(lat::DOUBLE) - min(lat::DOUBLE)) / (count(DISTINCT lat) - 1) END AS lat_step,
       CASE WHEN count(DISTINCT lon) > 1 THEN (max(lon::DOUBLE) - min(lon::DOUBLE)) / (count(DISTINCT lon) - 1) END AS lon_step
FROM grid_obs GROUP BY file_name
