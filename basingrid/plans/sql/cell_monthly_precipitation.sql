WITH c AS (
  SELECT DISTINCT time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs WHERE variable = 'tp'
)
SELECT lat, lon, year(time)::INTEGER AS year, month(time)::INTEGER AS month,
       coalesce(sum(value * 1000), 0.0) AS total_mm, count(value) AS n_valid, count(DISTINCT time) AS n_steps
FROM c GROUP BY lat, lon, year(time), month(time)
