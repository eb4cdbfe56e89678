SELECT DISTINCT file_name, lon::DOUBLE AS lon,
       CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END AS lon_wrapped
FROM grid_obs
