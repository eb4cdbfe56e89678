WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY finished_at DESC,
             CASE WHEN ok = false THEN 0 WHEN ok IS NULL THEN 1 ELSE 2 END) AS rn
  FROM fetch_log
), a AS (
  SELECT path, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
         count(*) FILTER (WHERE NOT ok) AS failures, count(*) FILTER (WHERE ok IS NULL) AS unknown
  FROM fetch_log GROUP BY path
)
SELECT a.path, attempts, successes, failures, unknown, r.ok AS last_ok, r.message AS last_message
FROM a JOIN r ON a.path = r.path AND r.rn = 1
