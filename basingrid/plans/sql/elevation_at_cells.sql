WITH meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
)
SELECT c.lat, c.lon, c.px, c.py, pix.px IS NOT NULL AS on_raster, pix.raw,
       CASE WHEN pix.raw < -30000 THEN NULL ELSE pix.raw END AS elevation
FROM (SELECT lat, lon, floor((lon - x0) / dx)::BIGINT AS px, floor((lat - y0) / dy)::BIGINT AS py
      FROM (SELECT DISTINCT round(lat::DOUBLE, 2) AS lat,
                   round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon
            FROM grid_obs), meta) c
LEFT JOIN pix ON pix.px = c.px AND pix.py = c.py
