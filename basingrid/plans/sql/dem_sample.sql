WITH meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
)
SELECT point_id, p.px, p.py, pix.raw AS elevation
FROM (SELECT point_id, floor((CASE WHEN lon > 180 THEN lon - 360 ELSE lon END - x0) / dx)::BIGINT AS px,
             floor((lat - y0) / dy)::BIGINT AS py FROM query_points, meta) p
LEFT JOIN pix ON pix.px = p.px AND pix.py = p.py
