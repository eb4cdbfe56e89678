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
ax AS (SELECT DISTINCT variable, 'lat' AS axis, lat AS c FROM g UNION SELECT DISTINCT variable, 'lon', lon FROM g),
near AS (
  SELECT variable, point_id, axis, c,
         row_number() OVER (PARTITION BY variable, point_id, axis
                            ORDER BY round(abs(CASE WHEN axis = 'lat' THEN req_lat ELSE req_lon END - c), 9), c DESC) AS rn
  FROM pts, ax
),
m AS (
  SELECT a.variable, a.point_id, a.c AS lat, b.c AS lon FROM near a
  JOIN near b ON b.point_id = a.point_id AND b.variable = a.variable AND b.axis = 'lon' AND b.rn = 1
  WHERE a.axis = 'lat' AND a.rn = 1
),
s AS (SELECT m.point_id, g.variable, g.time, g.value FROM m JOIN g USING (variable, lat, lon))
SELECT point_id, time,
       max(value) FILTER (WHERE variable = 't2m') AS t2m,
       max(value) FILTER (WHERE variable = 'tp') AS tp,
       max(value) FILTER (WHERE variable = 'precipitation') AS precipitation
FROM s GROUP BY point_id, time
