WITH meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
)
SELECT px, py, elevation, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat FROM pix, meta
