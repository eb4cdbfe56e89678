WITH meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
)
SELECT g.file_name, g.variable, g.time, g.lat, g.lon, g.value, g.loaded_at, pix.raw AS elevation_m
FROM (SELECT *, floor((round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) - x0) / dx)::BIGINT AS px,
             floor((round(lat::DOUBLE, 2) - y0) / dy)::BIGINT AS py FROM grid_obs, meta) g
LEFT JOIN pix ON pix.px = g.px AND pix.py = g.py
