WITH span AS (SELECT date_trunc('month', min(time)) AS t0, date_trunc('month', max(time)) AS t1 FROM grid_obs),
months AS (SELECT unnest(generate_series(t0, t1, INTERVAL 1 MONTH)) AS m FROM span),
vars AS (SELECT DISTINCT variable FROM grid_obs),
frame AS (
  SELECT variable, year(m)::INTEGER AS year, month(m)::INTEGER AS month,
         day(last_day(m)) * CASE variable WHEN 'precipitation' THEN 1 WHEN 't2m' THEN 4 WHEN 'tp' THEN 4 END AS expected
  FROM vars, months
),
c AS (
  SELECT variable, year(time) AS year, month(time) AS month, count(DISTINCT time) AS present_steps,
         count(DISTINCT (round(lat::DOUBLE, 2), round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2))) AS n_cells,
         count(DISTINCT file_name) AS n_files
  FROM grid_obs GROUP BY ALL
)
SELECT f.variable, f.year, f.month, f.expected::INTEGER AS expected_steps,
       coalesce(c.present_steps, 0)::BIGINT AS present_steps, coalesce(c.n_cells, 0)::BIGINT AS n_cells,
       coalesce(c.n_files, 0)::BIGINT AS n_files, coalesce(c.present_steps, 0) = f.expected AS complete
FROM frame f LEFT JOIN c USING (variable, year, month)
