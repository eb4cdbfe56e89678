WITH v AS (SELECT DISTINCT plan_id, trim(unnest(variables)) AS variable FROM download_plans),
y AS (SELECT DISTINCT plan_id, unnest(years) AS year FROM download_plans),
m0 AS (SELECT plan_id, trim(unnest(months)) AS m FROM download_plans),
m AS (SELECT DISTINCT plan_id, lpad(TRY_CAST(m AS INTEGER)::VARCHAR, 2, '0') AS month FROM m0
      WHERE regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) BETWEEN 1 AND 12),
manifest AS (
  SELECT plan_id, variable, year, month, 'ERA5_Land_' || variable || '_' || year || '_' || month || '.nc' AS file_name
  FROM v JOIN y USING (plan_id) JOIN m USING (plan_id)
  WHERE variable IS NOT NULL AND year IS NOT NULL
),
present AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM archive_files)
SELECT DISTINCT file_name, variable, year, month FROM manifest WHERE file_name NOT IN (SELECT file_name FROM present)
