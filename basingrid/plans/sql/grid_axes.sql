WITH a AS (
  SELECT DISTINCT 'lat' AS axis, round(lat::DOUBLE, 2) AS coord FROM grid_obs
  UNION
  SELECT DISTINCT 'lon' AS axis, round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) FROM grid_obs
), s AS (
  SELECT axis, coord,
         row_number() OVER (PARTITION BY axis ORDER BY CASE WHEN axis = 'lat' THEN -coord ELSE coord END) - 1 AS idx,
         count(*) OVER (PARTITION BY axis) AS n,
         max(coord) OVER (PARTITION BY axis) AS hi, min(coord) OVER (PARTITION BY axis) AS lo
  FROM a
)
SELECT axis, idx::INTEGER AS idx, coord, n::BIGINT AS n, CASE WHEN n > 1 THEN (hi - lo) / (n - 1) END AS step FROM s
