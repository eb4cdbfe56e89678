WITH l AS (SELECT file_name, loaded_at, max(time) AS period_end FROM grid_obs GROUP BY file_name, loaded_at),
d AS (SELECT *, floor((epoch(loaded_at) - epoch(period_end)) / 86400)::BIGINT AS delay_days FROM l)
SELECT file_name, loaded_at, period_end, delay_days FROM d WHERE delay_days > 31
