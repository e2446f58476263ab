WITH RECURSIVE d AS (SELECT DISTINCT * FROM monitor_log),
ticks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_time, device_id ORDER BY written_at DESC, log_id DESC) AS rn FROM d
  ) WHERE rn = 1 AND status = 'ok'
),
thresholds AS (SELECT k / 20.0::DOUBLE AS threshold FROM range(10, 20) r(k)),
cand AS (
  SELECT threshold, device_id, tick_time, max_fault_probability AS p,
         row_number() OVER (PARTITION BY threshold, device_id ORDER BY tick_time) AS rn
  FROM ticks JOIN thresholds ON max_fault_probability >= threshold
),
fold AS (
  SELECT threshold, device_id, rn, tick_time, true AS emitted, tick_time AS last_t, p AS last_p FROM cand WHERE rn = 1
  UNION ALL
  SELECT c.threshold, c.device_id, c.rn, c.tick_time,
         (epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p) AS emitted,
         CASE WHEN epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p THEN c.tick_time ELSE f.last_t END,
         CASE WHEN epoch_us(c.tick_time) - epoch_us(f.last_t) > 3600000000 OR c.p > 1.2 * f.last_p THEN c.p ELSE f.last_p END
  FROM fold f JOIN cand c ON c.threshold = f.threshold AND c.device_id = f.device_id AND c.rn = f.rn + 1
),
alerts AS (SELECT threshold, device_id, tick_time FROM fold WHERE emitted),
reports AS (
  SELECT DISTINCT reading_id, f_device, f_time FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
    AND (f_err_code <> '0' OR f_alarm = '1')
),
announced AS (
  SELECT a.threshold, count(DISTINCT r.reading_id) AS reports, count(DISTINCT (a.device_id, a.tick_time)) AS confirmed
  FROM alerts a JOIN reports r
    ON r.f_device = a.device_id AND r.f_time >= a.tick_time AND r.f_time < a.tick_time + INTERVAL 24 HOUR
  GROUP BY a.threshold
),
watched AS (
  SELECT count(DISTINCT r.reading_id) AS reports FROM ticks t JOIN reports r
    ON r.f_device = t.device_id AND r.f_time >= t.tick_time AND r.f_time < t.tick_time + INTERVAL 24 HOUR
),
sent AS (SELECT threshold, count(*) AS alerts FROM alerts GROUP BY threshold)
SELECT threshold, coalesce(s.alerts, 0) AS alerts, coalesce(n.confirmed, 0) AS confirmed_alerts,
       coalesce(n.confirmed, 0) / nullif(s.alerts, 0)::DOUBLE AS precision,
       w.reports AS watched_reports, coalesce(n.reports, 0) AS announced_reports,
       coalesce(n.reports, 0) / nullif(w.reports, 0)::DOUBLE AS recall
FROM thresholds LEFT JOIN sent s USING (threshold) LEFT JOIN announced n USING (threshold) CROSS JOIN watched w
