WITH t AS (
  SELECT count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_failed,
         count(*) FILTER (WHERE ok IS NULL) AS n_unknown FROM fetch_log
)
SELECT path, message, finished_at, n_ok, n_failed, n_unknown FROM fetch_log, t WHERE ok = false
