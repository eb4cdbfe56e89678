WITH c AS (
  SELECT time, round(lat::DOUBLE, 2) AS lat,
         round(CASE WHEN lon::DOUBLE > 180 THEN lon::DOUBLE - 360 ELSE lon::DOUBLE END, 2) AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_obs WHERE variable = 'precipitation'
), k AS (SELECT *, count(value) OVER (PARTITION BY time, lat, lon) AS nv FROM c),
steps AS (SELECT DISTINCT time, lat, lon, value FROM k WHERE value IS NOT NULL OR nv = 0),
st AS (SELECT lat, lon, row_number() OVER (ORDER BY lat, lon)::INTEGER AS id FROM (SELECT DISTINCT lat, lon FROM c)),
o AS (
  SELECT st.id, s.time, row_number() OVER (PARTITION BY st.id ORDER BY s.time)::INTEGER AS seq, s.value,
         min(s.time) OVER (PARTITION BY st.id)::DATE AS start_date, st.lat, st.lon
  FROM steps s JOIN st USING (lat, lon)
)
SELECT id, lat, lon, min(start_date) AS start_date, list(value ORDER BY seq) AS "values" FROM o GROUP BY id, lat, lon
