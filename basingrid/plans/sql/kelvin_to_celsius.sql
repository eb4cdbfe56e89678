SELECT time, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       CASE WHEN isnan(value) THEN NULL ELSE value END - 273.15 AS value_c
FROM grid_obs WHERE variable = 't2m'
