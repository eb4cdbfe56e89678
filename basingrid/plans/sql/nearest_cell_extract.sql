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
gv AS (SELECT * FROM g WHERE variable = 't2m'),
ax AS (SELECT DISTINCT 'lat' AS axis, lat AS c FROM gv UNION SELECT DISTINCT 'lon', lon FROM gv),
near AS (
  SELECT point_id, axis, c,
         row_number() OVER (PARTITION BY point_id, axis
                            ORDER BY round(abs(CASE WHEN axis = 'lat' THEN req_lat ELSE req_lon END - c), 9), c DESC) AS rn
  FROM pts, ax
),
m AS (
  SELECT p.point_id, p.req_lat, p.req_lon, a.c AS lat, b.c AS lon FROM pts p
  JOIN near a ON a.point_id = p.point_id AND a.axis = 'lat' AND a.rn = 1
  JOIN near b ON b.point_id = p.point_id AND b.axis = 'lon' AND b.rn = 1
),
k AS (SELECT *, count(value) OVER (PARTITION BY time, lat, lon) AS nv FROM gv),
steps AS (SELECT DISTINCT time, lat, lon, value FROM k WHERE value IS NOT NULL OR nv = 0)
SELECT m.point_id, s.time, m.req_lat, m.req_lon, m.lat, m.lon, s.value FROM m JOIN steps s USING (lat, lon)
