WITH meta AS (SELECT x0, y0, dx, dy FROM dem_meta),
e AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles),
pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw,
         max(CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END) AS elevation
  FROM e GROUP BY ALL
),
st AS (
  SELECT lat, lon, row_number() OVER (ORDER BY lat, lon)::INTEGER AS id
  FROM (SELECT DISTINCT round(lat::DOUBLE, 2) AS lat,
               round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon
        FROM grid_obs WHERE variable = 'precipitation')
),
cat AS (
  SELECT st.id, 'station' || st.id AS name, st.lat, st.lon, coalesce(pix.elevation, -99.0) AS elev,
         'station' || st.id || '_pcp.txt' AS pcp
  FROM st, meta LEFT JOIN pix ON pix.px = floor((st.lon - meta.x0) / meta.dx)::BIGINT
                             AND pix.py = floor((st.lat - meta.y0) / meta.dy)::BIGINT
)
SELECT id, name, lat, lon, elev, pcp FROM cat
