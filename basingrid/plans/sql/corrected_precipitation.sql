WITH c AS (
  SELECT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         max(CASE WHEN isnan(value) THEN NULL WHEN variable = 'tp' THEN value * 1000 ELSE value END) AS mm
  FROM grid_obs WHERE variable IN ('tp', 'precipitation') GROUP BY ALL
), d AS (
  SELECT lat, lon, time::DATE AS day, sum(mm) FILTER (WHERE variable = 'tp') AS reanalysis,
         sum(mm) FILTER (WHERE variable = 'precipitation') AS product
  FROM c GROUP BY ALL HAVING count(mm) = count(*) AND count(DISTINCT variable) = 2
), f AS (
  SELECT lat, lon, month(day) AS month, CASE WHEN sum(reanalysis) > 0 THEN sum(product) / sum(reanalysis) ELSE 1 END AS factor
  FROM d GROUP BY ALL
)
SELECT c.time, c.lat, c.lon, c.mm AS raw_mm, coalesce(f.factor, 1.0) AS factor, c.mm * coalesce(f.factor, 1.0) AS corrected_mm
FROM c LEFT JOIN f ON f.lat = c.lat AND f.lon = c.lon AND f.month = month(c.time) WHERE c.variable = 'tp'
