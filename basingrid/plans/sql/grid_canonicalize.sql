WITH o AS (
  SELECT max(round(lat::DOUBLE, 2)) AS north,
         min(round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2)) AS west
  FROM grid_obs
)
SELECT file_name, variable, time, lat::DOUBLE AS lat,
       CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END AS lon,
       round((o.north - round(lat::DOUBLE, 2)) / 0.1)::INTEGER AS iy,
       round((round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) - o.west) / 0.1)::INTEGER AS ix,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
FROM grid_obs, o
