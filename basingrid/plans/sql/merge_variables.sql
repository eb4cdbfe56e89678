WITH c AS (
  SELECT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs WHERE variable IN ('t2m', 'tp', 'precipitation')
)
SELECT time, lat, lon,
       max(value) FILTER (WHERE variable = 't2m') AS t2m,
       max(value) FILTER (WHERE variable = 'tp') AS tp,
       max(value) FILTER (WHERE variable = 'precipitation') AS precipitation
FROM c GROUP BY time, lat, lon
