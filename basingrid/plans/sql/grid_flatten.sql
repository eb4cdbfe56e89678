WITH e AS (
  SELECT *, unnest(packed[1:least(len(packed), ny * nx)]) AS p,
         generate_subscripts(packed[1:least(len(packed), ny * nx)], 1) - 1 AS k
  FROM hourly_slabs
)
SELECT slab_id, k::INTEGER AS k, variable, time,
       (CASE WHEN lat_step < 0 THEN row0 + k // nx ELSE row0 + ny - 1 - k // nx END)::INTEGER AS iy,
       (col0 + k % nx)::INTEGER AS ix,
       lat_first + (k // nx) * lat_step AS lat, lon_first + (k % nx) * lon_step AS lon,
       CASE WHEN p IS NULL OR p = fill_value THEN NULL ELSE p * scale_factor + add_offset END AS value
FROM e
