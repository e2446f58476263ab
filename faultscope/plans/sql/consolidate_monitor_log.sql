WITH d AS (SELECT DISTINCT * FROM monitor_log),
cons AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_time, device_id ORDER BY written_at DESC, log_id DESC) AS rn FROM d
  ) WHERE rn = 1
)
SELECT * FROM cons
