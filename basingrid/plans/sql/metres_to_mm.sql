SELECT time, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       CASE WHEN isnan(value) THEN NULL ELSE value END * 1000 AS value_mm
FROM grid_obs WHERE variable = 'tp'
