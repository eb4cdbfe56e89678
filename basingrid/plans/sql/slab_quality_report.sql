WITH s AS (
  SELECT file_name, time, row0, col0, len(packed) <> ny * nx AS broken,
         len(list_filter(packed, lambda p: p = fill_value)) AS fill, len(packed) AS elements
  FROM hourly_slabs
), t AS (
  SELECT file_name, count(*) AS n_slabs, count(*) FILTER (WHERE broken) AS n_broken,
         count(*) - count(DISTINCT (time, row0, col0)) AS n_repeated, count(DISTINCT time) AS n_hours,
         min(time) AS t0, max(time) AS t1, sum(fill) AS n_fill, sum(elements) AS n_elements
  FROM s GROUP BY file_name
)
SELECT file_name, n_slabs, n_broken, n_repeated, n_hours,
       ((epoch(t1) - epoch(t0)) / 3600 + 1 - n_hours)::BIGINT AS missing_hours,
       n_fill::BIGINT AS n_fill, n_elements::BIGINT AS n_elements
FROM t
