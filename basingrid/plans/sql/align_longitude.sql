WITH f AS (
  SELECT min(lon::DOUBLE) >= 0 AND max(lon::DOUBLE) > 180 AS wide
  FROM grid_obs WHERE file_name = 'precipitation_daily_2019_2020.nc'
)
SELECT point_id, lon,
       CASE WHEN lon < 0 AND coalesce(f.wide, false) THEN lon + 360
            WHEN lon > 180 AND NOT coalesce(f.wide, false) THEN lon - 360 ELSE lon END AS lon_aligned
FROM query_points, f WHERE lon IS NOT NULL
