"""Reference SQL of the jobs, for DuckDB over the same tables as views.

Each statement states what a job returns in plain SQL so tests can compare
the Spark job with an independent computation. Most live as ``sql/<job>.sql``
beside the jobs. The watershed statements share a prefix that reprojects the
vertices and builds the edge table; the cell mask is then computed by brute
force, testing every cell of a feature's box against every edge, which is a
different method from the job's lattice joins and row sweep.
"""

from __future__ import annotations

from importlib import resources

from basingrid.functions import projection as pj


def _series(terms: tuple[float, ...], fn_a: str, arg_a: str, fn_b: str, arg_b: str) -> str:
    return " ".join(f"- ({c!r}) * {fn_a}({2 * j} * {arg_a}) * {fn_b}({2 * j} * {arg_b})"
                    for j, c in enumerate(terms, start=1))


def _edges_prefix() -> str:
    k0a = pj.UTM_K0 * pj._A
    xi_p = f"xi {_series(pj._BETA, 'sin', 'xi', 'cosh', 'eta')}"
    eta_p = f"eta {_series(pj._BETA, 'cos', 'xi', 'sinh', 'eta')}"
    phi = "chi " + " ".join(f"+ ({d!r}) * sin({2 * j} * chi)" for j, d in enumerate(pj._DELTA, start=1))
    r = pj.WEB_MERCATOR_RADIUS
    return f"""WITH rr AS (
  SELECT feature_id, aoi_id, epsg, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring FROM watersheds
), vv AS (
  SELECT feature_id, aoi_id, epsg, ring::INTEGER AS ring, unnest(pts) AS p, generate_subscripts(pts, 1) - 1 AS seq FROM rr
), v1 AS (
  SELECT feature_id, aoi_id, epsg, ring, seq::INTEGER AS seq, p.x AS x, p.y AS y,
         p.y / {k0a!r} AS xi, (p.x - {pj.UTM_FALSE_EASTING!r}) / {k0a!r} AS eta FROM vv
), v2 AS (SELECT *, {xi_p} AS xi_p, {eta_p} AS eta_p FROM v1
), v3 AS (SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi FROM v2
), verts AS (
  SELECT feature_id, aoi_id, epsg, ring, seq,
         CASE WHEN epsg = 4326 THEN x WHEN epsg = 3857 THEN degrees(x / {r!r})
              WHEN epsg BETWEEN 32601 AND 32660 THEN (epsg - 32600) * 6.0 - 183.0 + degrees(atan2(sinh(eta_p), cos(xi_p))) END AS lon,
         CASE WHEN epsg = 4326 THEN y WHEN epsg = 3857 THEN degrees(2 * atan(exp(y / {r!r})) - pi() / 2)
              WHEN epsg BETWEEN 32601 AND 32660 THEN degrees({phi}) END AS lat
  FROM v3
), dd AS (
  SELECT *, lag(lon) OVER w = lon AND lag(lat) OVER w = lat AS rep FROM verts
  WHERE lon IS NOT NULL WINDOW w AS (PARTITION BY feature_id, ring ORDER BY seq)
), kept AS (
  SELECT *, count(DISTINCT (lon, lat)) OVER (PARTITION BY feature_id, ring) AS nd FROM dd WHERE rep IS NOT TRUE
), e0 AS (
  SELECT feature_id, aoi_id, ring, seq, lon AS x1, lat AS y1,
         coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS x2,
         coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS y2
  FROM kept WHERE nd >= 3
  WINDOW w AS (PARTITION BY feature_id, ring ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), edges AS (
  SELECT feature_id, aoi_id, ring,
         (row_number() OVER (PARTITION BY feature_id, ring ORDER BY seq) - 1)::INTEGER AS seq, x1, y1, x2, y2
  FROM e0 WHERE x1 <> x2 OR y1 <> y2
), cells AS (
  SELECT DISTINCT round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon FROM grid_obs
), fbox AS (
  SELECT aoi_id, feature_id, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy FROM edges GROUP BY ALL
), pairs AS (
  SELECT b.aoi_id, b.feature_id, c.lat, c.lon, e.x1, e.y1, e.x2, e.y2
  FROM fbox b JOIN cells c ON c.lon BETWEEN b.minx - 0.05 AND b.maxx + 0.05 AND c.lat BETWEEN b.miny - 0.05 AND b.maxy + 0.05
  JOIN edges e ON e.feature_id = b.feature_id
), per_feature AS (
  SELECT aoi_id, feature_id, lat, lon,
         sum(CASE WHEN (y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         bool_or(greatest(x1, x2) > lon - 0.05 AND least(x1, x2) < lon + 0.05
                 AND greatest(y1, y2) > lat - 0.05 AND least(y1, y2) < lat + 0.05
                 AND abs((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)) < 0.05 * abs(y2 - y1) + 0.05 * abs(x2 - x1)) AS hit
  FROM pairs GROUP BY ALL
), mask AS (
  SELECT aoi_id, lat, lon, bool_or(inside) AS centre_inside FROM per_feature
  WHERE inside OR hit GROUP BY aoi_id, lat, lon
), boxes AS (
  SELECT aoi_id, min(lon) AS minx, min(lat) AS miny, max(lon) AS maxx, max(lat) AS maxy FROM verts GROUP BY aoi_id
), kept_cells AS (
  SELECT m.aoi_id, m.lat, m.lon FROM mask m JOIN boxes b USING (aoi_id)
  WHERE m.lat BETWEEN b.miny AND b.maxy AND m.lon BETWEEN b.minx AND b.maxx
), rect_kept AS (
  SELECT r.aoi_id, c.lat, c.lon, k.aoi_id IS NOT NULL AS in_aoi
  FROM (SELECT aoi_id, min(lat) AS a, max(lat) AS b, min(lon) AS c, max(lon) AS d FROM kept_cells GROUP BY aoi_id) r
  JOIN cells c ON c.lat BETWEEN r.a AND r.b AND c.lon BETWEEN r.c AND r.d
  LEFT JOIN kept_cells k ON k.aoi_id = r.aoi_id AND k.lat = c.lat AND k.lon = c.lon
), rect_mask AS (
  SELECT r.aoi_id, c.lat, c.lon, k.aoi_id IS NOT NULL AS in_aoi
  FROM (SELECT aoi_id, min(lat) AS a, max(lat) AS b, min(lon) AS c, max(lon) AS d FROM mask GROUP BY aoi_id) r
  JOIN cells c ON c.lat BETWEEN r.a AND r.b AND c.lon BETWEEN r.c AND r.d
  LEFT JOIN mask k ON k.aoi_id = r.aoi_id AND k.lat = c.lat AND k.lon = c.lon
), g AS (
  SELECT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM grid_obs
), gk AS (SELECT *, count(value) OVER (PARTITION BY variable, time, lat, lon) AS nv FROM g
), steps AS (SELECT DISTINCT variable, time, lat, lon, value FROM gk WHERE value IS NOT NULL OR nv = 0
), meta AS (SELECT x0, y0, dx, dy FROM dem_meta
), de AS (SELECT px0, py0, width, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles
), pix AS (
  SELECT (px0 + k % width)::BIGINT AS px, (py0 + k // width)::BIGINT AS py,
         max(CASE WHEN isnan(v) THEN NULL ELSE v::DOUBLE END) AS raw FROM de GROUP BY ALL
)
"""


WATERSHED_SELECTS = {
    "reproject_coordinates": "SELECT feature_id, ring, seq, lon, lat FROM verts WHERE lon IS NOT NULL",
    "watershed_load": "SELECT feature_id, aoi_id, ring, seq, x1, y1, x2, y2 FROM edges",
    "aoi_bounds": """SELECT w.aoi_id, b.minx, b.miny, b.maxx, b.maxy, w.n AS n_features
FROM (SELECT aoi_id, count(*) AS n FROM watersheds GROUP BY aoi_id) w LEFT JOIN boxes b USING (aoi_id)""",
    "polygon_cell_mask": "SELECT aoi_id, lat, lon, centre_inside FROM mask",
    "bbox_subset": """SELECT b.aoi_id, o.file_name, o.variable, o.time, o.lat::DOUBLE AS lat, o.lon::DOUBLE AS lon, o.value
FROM grid_obs o JOIN boxes b
  ON round(o.lat::DOUBLE, 2) BETWEEN b.miny AND b.maxy
 AND round(CASE WHEN o.lon::DOUBLE > 180 THEN o.lon::DOUBLE - 360 ELSE o.lon::DOUBLE END, 2) BETWEEN b.minx AND b.maxx""",
    "polygon_clip": """SELECT r.aoi_id, s.variable, s.time, s.lat, s.lon, r.in_aoi, CASE WHEN r.in_aoi THEN s.value END AS value
FROM rect_mask r JOIN steps s USING (lat, lon)""",
    "station_ids": """SELECT aoi_id, row_number() OVER (PARTITION BY aoi_id ORDER BY lat, lon)::INTEGER AS id, lat, lon, in_aoi
FROM rect_kept""",
    "watershed_climate": """SELECT r.aoi_id, r.lat, r.lon, r.in_aoi,
       CASE WHEN r.in_aoi THEN avg(s.value - 273.15) FILTER (WHERE s.variable = 't2m') END AS mean_t2m_c,
       CASE WHEN r.in_aoi THEN coalesce(sum(s.value * 1000) FILTER (WHERE s.variable = 'tp'), 0.0) ELSE 0.0 END AS total_tp_mm,
       CASE WHEN r.in_aoi THEN count(s.value) FILTER (WHERE s.variable = 't2m') ELSE 0 END AS n_t2m,
       CASE WHEN r.in_aoi THEN count(s.value) FILTER (WHERE s.variable = 'tp') ELSE 0 END AS n_tp
FROM rect_kept r LEFT JOIN steps s ON s.lat = r.lat AND s.lon = r.lon AND s.variable IN ('t2m', 'tp')
GROUP BY r.aoi_id, r.lat, r.lon, r.in_aoi""",
    "watershed_daily_precipitation": """SELECT m.aoi_id, s.time::DATE AS day, avg(s.value) AS mean_mm,
       count(DISTINCT CASE WHEN s.value IS NOT NULL THEN (s.lat, s.lon) END) AS n_cells
FROM mask m JOIN steps s USING (lat, lon) WHERE s.variable = 'precipitation' GROUP BY m.aoi_id, s.time::DATE""",
    "watershed_daily_weather": """SELECT k.aoi_id, k.id, c.day, k.lat, k.lon,
       coalesce(max(s.value) FILTER (WHERE k.in_aoi AND s.variable = 'precipitation'), -99.0) AS precipitation_mm,
       coalesce(min(s.value - 273.15) FILTER (WHERE k.in_aoi AND s.variable = 't2m'), -99.0) AS tmin_c,
       coalesce(max(s.value - 273.15) FILTER (WHERE k.in_aoi AND s.variable = 't2m'), -99.0) AS tmax_c
FROM (SELECT aoi_id, row_number() OVER (PARTITION BY aoi_id ORDER BY lat, lon)::INTEGER AS id, lat, lon, in_aoi FROM rect_kept) k
CROSS JOIN (SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE AS day FROM grid_obs) c
LEFT JOIN steps s ON s.lat = k.lat AND s.lon = k.lon AND s.time::DATE = c.day GROUP BY k.aoi_id, k.id, c.day, k.lat, k.lon""",
    "watershed_water_balance": """SELECT aoi_id, year(day) AS year, month(day) AS month, count(*) AS n_days, sum(p) AS precipitation_mm,
       sum(e) AS pet_mm, sum(p) - sum(e) AS balance_mm
FROM (SELECT aoi_id, day, avg(p) AS p,
             avg(greatest(0, 0.0009384 * 37.586 * (1 + 0.033 * cos(2 * pi() * j / 365))
                             * (w * sin(f) * sin(s) + cos(f) * cos(s) * sin(w)) * ((a + b) / 2 + 17.8) * sqrt(b - a))) AS e
      FROM (SELECT *, acos(greatest(-1, least(1, -tan(f) * tan(s)))) AS w
            FROM (SELECT m.aoi_id, t.time::DATE AS day, dayofyear(t.time::DATE) AS j, radians(m.lat) AS f,
                         0.409 * sin(2 * pi() * dayofyear(t.time::DATE) / 365 - 1.39) AS s,
                         max(t.value) FILTER (WHERE t.variable = 'precipitation') AS p,
                         min(t.value - 273.15) FILTER (WHERE t.variable = 't2m') AS a,
                         max(t.value - 273.15) FILTER (WHERE t.variable = 't2m') AS b
                  FROM mask m JOIN steps t USING (lat, lon) GROUP BY m.aoi_id, m.lat, m.lon, t.time::DATE))
      WHERE p IS NOT NULL AND a IS NOT NULL GROUP BY aoi_id, day)
GROUP BY ALL""",
    "watershed_elevation_summary": """SELECT m.aoi_id, count(*) AS n_cells, count(e) AS n_valid, min(e) AS min_m, max(e) AS max_m,
       avg(e) AS mean_m
FROM (SELECT m.aoi_id, CASE WHEN pix.raw < -30000 THEN NULL ELSE pix.raw END AS e
      FROM mask m, meta LEFT JOIN pix ON pix.px = floor((m.lon - meta.x0) / meta.dx)::BIGINT
                                     AND pix.py = floor((m.lat - meta.y0) / meta.dy)::BIGINT) m
GROUP BY m.aoi_id""",
    "grid_elevation_export": """SELECT r.aoi_id, s.time, s.lat, s.lon, CASE WHEN r.in_aoi THEN s.value END AS value, pix.raw AS elevation_m
FROM rect_kept r JOIN steps s ON s.lat = r.lat AND s.lon = r.lon AND s.variable = 'precipitation'
CROSS JOIN meta LEFT JOIN pix ON pix.px = floor((r.lon - meta.x0) / meta.dx)::BIGINT
                             AND pix.py = floor((r.lat - meta.y0) / meta.dy)::BIGINT""",
    "watershed_stations": """SELECT k.aoi_id, k.id, 'station' || k.id AS name, k.lat, k.lon,
       coalesce(CASE WHEN pix.raw < -30000 THEN NULL ELSE pix.raw END, -99.0) AS elev,
       'station' || k.id || '_pcp.txt' AS pcp, k.in_aoi, st.start_date, coalesce(st.n_steps, 0) AS n_steps
FROM (SELECT aoi_id, row_number() OVER (PARTITION BY aoi_id ORDER BY lat, lon)::INTEGER AS id, lat, lon, in_aoi
      FROM rect_kept) k
CROSS JOIN meta
LEFT JOIN pix ON pix.px = floor((k.lon - meta.x0) / meta.dx)::BIGINT
             AND pix.py = floor((k.lat - meta.y0) / meta.dy)::BIGINT
LEFT JOIN (SELECT lat, lon, min(time)::DATE AS start_date, count(*) AS n_steps
           FROM steps WHERE variable = 'precipitation' GROUP BY lat, lon) st USING (lat, lon)""",
}


#: Every sheet is looked up at the centres of all pixels within 12 degrees of the raster's first corner.
MOSAIC = """WITH query_points AS (
  SELECT {{'px': px, 'py': py}} AS point_id, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat
  FROM dem_meta, range(-40, 240) a(px), range(-40, 240) b(py)
), sampled AS ({lookup})
SELECT point_id.px AS px, point_id.py AS py, any_value(lon) AS lon, any_value(lat) AS lat, count(elevation_m) AS n_sheets,
       avg(elevation_m) AS elevation_m
FROM sampled JOIN query_points USING (point_id) GROUP BY point_id"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement over the tables registered as views."""
    out = {}
    folder = resources.files("basingrid.plans").joinpath("sql")
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    out["terrain_mosaic"] = MOSAIC.format(lookup=out["terrain_sheet_elevations"])
    prefix = _edges_prefix()
    for name, select in WATERSHED_SELECTS.items():
        out[name] = prefix + select
    return out
