WITH e AS (SELECT tile_id, unnest(elevation) AS v, generate_subscripts(elevation, 1) - 1 AS k FROM dem_tiles)
SELECT tile_id, k::INTEGER AS k, v::DOUBLE AS raw,
       CASE WHEN isnan(v) OR v < -30000 THEN NULL ELSE v::DOUBLE END AS elevation
FROM e
