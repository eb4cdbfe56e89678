WITH g AS (
  SELECT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs
),
pts AS (
  SELECT point_id, lat::DOUBLE AS req_lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS req_lon
  FROM query_points WHERE lat IS NOT NULL AND lon IS NOT NULL
),
ax AS (SELECT DISTINCT 'lat' AS axis, lat AS c FROM g UNION SELECT DISTINCT 'lon', lon FROM g),
ends AS (SELECT axis, min(c) AS lo, max(c) AS hi FROM ax GROUP BY axis),
near AS (
  SELECT point_id, axis, c,
         row_number() OVER (PARTITION BY point_id, axis
                            ORDER BY round(abs(CASE WHEN axis = 'lat' THEN req_lat ELSE req_lon END - c), 9), c DESC) AS rn
  FROM pts, ax
),
meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
),
m AS (
  SELECT p.point_id, a.c AS lat, b.c AS lon,
         p.req_lat BETWEEN la.lo - 0.05 AND la.hi + 0.05 AND p.req_lon BETWEEN lo.lo - 0.05 AND lo.hi + 0.05 AS on_grid
  FROM pts p
  JOIN near a ON a.point_id = p.point_id AND a.axis = 'lat' AND a.rn = 1
  JOIN near b ON b.point_id = p.point_id AND b.axis = 'lon' AND b.rn = 1
  JOIN ends la ON la.axis = 'lat' JOIN ends lo ON lo.axis = 'lon'
)
SELECT m.point_id, m.lat, m.lon, m.on_grid, pix.elevation
FROM m, meta LEFT JOIN pix ON pix.px = floor((m.lon - meta.x0) / meta.dx)::BIGINT
                          AND pix.py = floor((m.lat - meta.y0) / meta.dy)::BIGINT
