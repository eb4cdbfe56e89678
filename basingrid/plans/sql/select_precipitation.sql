WITH s AS (
  SELECT CASE WHEN bool_or(variable = 'precipitation') THEN 'precipitation' ELSE min(variable) END AS source FROM grid_obs
), c AS (
  SELECT time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, s.source
  FROM grid_obs, s WHERE variable = s.source
), k AS (SELECT *, count(value) OVER (PARTITION BY time, lat, lon) AS nv FROM c)
SELECT DISTINCT time, lat, lon, value, source FROM k WHERE value IS NOT NULL OR nv = 0
