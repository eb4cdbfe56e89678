WITH d AS (
  SELECT round(lat::DOUBLE, 2) AS lat, round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         time::DATE AS day, max(value) AS value
  FROM grid_obs WHERE variable = 'precipitation' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), w AS (
  SELECT a.lat, a.lon, a.day, l.days, sum(b.value) AS total
  FROM d a CROSS JOIN (SELECT unnest([1, 2, 3, 5, 10])::INTEGER AS days) l
  JOIN d b ON b.lat = a.lat AND b.lon = a.lon AND b.day > a.day - l.days AND b.day <= a.day
  GROUP BY a.lat, a.lon, a.day, l.days HAVING count(*) = l.days
)
SELECT lat, lon, year(day)::INTEGER AS year, days, count(*) AS n_windows, max(total) AS max_mm,
       arg_max(day, (round(total, 6), day)) AS last_day
FROM w GROUP BY ALL
