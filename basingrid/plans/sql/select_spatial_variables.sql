SELECT variable,
       count(DISTINCT round(lat::DOUBLE, 2)) AS n_lat,
       count(DISTINCT round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2)) AS n_lon,
       count(DISTINCT round(lat::DOUBLE, 2)) > 1
         AND count(DISTINCT round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2)) > 1 AS spatial
FROM grid_obs GROUP BY variable
