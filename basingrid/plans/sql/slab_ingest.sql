WITH good AS (
  SELECT DISTINCT file_name, variable, time, row0, col0, ny, nx, lat_first, lon_first, lat_step, lon_step,
         scale_factor, add_offset, fill_value, packed
  FROM hourly_slabs WHERE len(packed) = ny * nx
), e AS (SELECT *, unnest(packed) AS p, generate_subscripts(packed, 1) - 1 AS k FROM good),
c AS (
  SELECT variable, time, round(lat_first + (k // nx) * lat_step, 2) AS lat, round(lon_first + (k % nx) * lon_step, 2) AS lon,
         file_name, CASE WHEN p IS NULL OR p = fill_value THEN NULL ELSE p * scale_factor + add_offset END AS value
  FROM e
)
SELECT variable, time, lat, lon, min(file_name) AS file_name, max(value) AS value FROM c GROUP BY variable, time, lat, lon
