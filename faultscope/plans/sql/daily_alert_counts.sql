WITH RECURSIVE d AS (SELECT DISTINCT * FROM monitor_log),
cons AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_time, device_id ORDER BY written_at DESC, log_id DESC) AS rn FROM d
  ) WHERE rn = 1
),
cand AS (
  SELECT device_id, tick_time, max_fault_probability AS p, avg_fault_probability, extreme_risk_count,
         row_number() OVER (PARTITION BY device_id ORDER BY tick_time) AS rn
  FROM cons WHERE status = 'ok' AND max_fault_probability >= 0.8
),
fold AS (
  SELECT device_id, rn, tick_time, p, true AS emitted, tick_time AS last_t, p AS last_p FROM cand WHERE rn = 1
  UNION ALL
  SELECT c.device_id, c.rn, c.tick_time, c.p,
         (epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p) AS emitted,
         CASE WHEN epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p THEN c.tick_time ELSE f.last_t END,
         CASE WHEN epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p THEN c.p ELSE f.last_p END
  FROM fold f JOIN cand c ON c.device_id = f.device_id AND c.rn = f.rn + 1
),
alerts AS (
  SELECT c.device_id, c.tick_time, c.p AS fault_probability, c.avg_fault_probability, c.extreme_risk_count
  FROM fold f JOIN cand c USING (device_id, rn) WHERE f.emitted
),
lg AS (
  SELECT CAST(tick_time AS DATE) AS day, count(*) AS ticks_logged,
         count_if(status = 'ok' AND max_fault_probability >= 0.8) AS candidates,
         count_if(status = 'failed') AS failed, count_if(status = 'no_data') AS no_data
  FROM cons GROUP BY 1
),
em AS (SELECT CAST(tick_time AS DATE) AS day, count(*) AS alerts, count(DISTINCT device_id) AS devices_alerted FROM alerts GROUP BY 1)
SELECT lg.day, ticks_logged, candidates, coalesce(alerts, 0) AS alerts, coalesce(devices_alerted, 0) AS devices_alerted, failed, no_data
FROM lg LEFT JOIN em USING (day)
