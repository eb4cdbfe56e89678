SELECT file_name, time, lat::DOUBLE AS lat,
       CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END AS lon,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM grid_obs WHERE variable = 't2m'
