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
reports AS (
  SELECT DISTINCT reading_id, f_device, f_time FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
    AND (f_err_code <> '0' OR f_alarm = '1')
)
SELECT a.device_id, a.tick_time, any_value(a.fault_probability) AS fault_probability, count(r.reading_id) AS fault_reports,
       min(r.f_time) AS first_fault_time, epoch_us(min(r.f_time) - a.tick_time) / 3.6e9 AS lead_hours,
       count(r.reading_id) > 0 AS confirmed
FROM alerts a LEFT JOIN reports r
  ON r.f_device = a.device_id AND r.f_time >= a.tick_time AND r.f_time < a.tick_time + INTERVAL 24 HOUR
GROUP BY a.device_id, a.tick_time
