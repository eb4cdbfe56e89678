-- UTM by Snyder's series (Map Projections: A Working Manual, 1987), exact to millimetres near the central meridian.
WITH pairs AS (
  SELECT s.*, p.point_id, radians(p.lat) AS phi, CASE WHEN p.lon > 180 THEN p.lon - 360 ELSE p.lon END AS lon, p.lat,
         0.0066943799901413165 AS e2, 0.006739496742276434 AS ep2, 6378137.0 AS r
  FROM terrain_sheets s, query_points p WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
),
terms AS (
  SELECT *, r / sqrt(1 - e2 * sin(phi) ** 2) AS n, tan(phi) ** 2 AS t, ep2 * cos(phi) ** 2 AS c,
         cos(phi) * radians(lon - (epsg % 100 * 6 - 183)) AS a,
         r * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
              - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * sin(2 * phi)
              + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * sin(4 * phi) - 35 * e2 ** 3 / 3072 * sin(6 * phi)) AS m
  FROM pairs
),
placed AS (
  SELECT *, CASE WHEN epsg = 4326 THEN lon WHEN epsg = 3857 THEN r * radians(lon)
                 WHEN epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760 THEN 500000 + 0.9996 * n * (
                   a + (1 - t + c) * a ** 3 / 6 + (5 - 18 * t + t ** 2 + 72 * c - 58 * ep2) * a ** 5 / 120) END AS x,
            CASE WHEN epsg = 4326 THEN lat WHEN epsg = 3857 THEN r * ln(tan(pi() / 4 + phi / 2))
                 WHEN epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760 THEN (epsg // 100 - 326) * 10000000 + 0.9996 * (
                   m + n * tan(phi) * (a ** 2 / 2 + (5 - t + 9 * c + 4 * c ** 2) * a ** 4 / 24
                                       + (61 - 58 * t + t ** 2 + 600 * c - 330 * ep2) * a ** 6 / 720)) END AS y
  FROM terms
),
pixels AS (SELECT *, floor((x - x0) / dx)::BIGINT AS px, floor((y - y0) / dy)::BIGINT AS py FROM placed WHERE x IS NOT NULL),
found AS (
  SELECT sheet_id, point_id, elevation[py * width + px + 1]::DOUBLE AS v FROM pixels
  WHERE px BETWEEN 0 AND width - 1 AND py BETWEEN 0 AND height - 1
)
SELECT sheet_id, point_id, CASE WHEN isnan(v) THEN NULL ELSE v END AS raw_m,
       CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v END AS elevation_m
FROM found
