WITH c AS (
  SELECT DISTINCT variable, time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs WHERE variable IN ('tp', 'precipitation')
), d AS (
  SELECT lat, lon, time::DATE AS day,
         sum(value * 1000) FILTER (WHERE variable = 'tp') AS reanalysis_mm,
         count(value) FILTER (WHERE variable = 'tp') AS steps,
         max(value) FILTER (WHERE variable = 'precipitation') AS product_mm,
         bool_or(variable = 'tp') AS has_tp, bool_or(variable = 'precipitation') AS has_product
  FROM c GROUP BY lat, lon, time::DATE
)
SELECT lat, lon, day, reanalysis_mm, steps, product_mm, product_mm - reanalysis_mm AS diff_mm
FROM d WHERE has_tp AND has_product
