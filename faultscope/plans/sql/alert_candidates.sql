WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
s AS (
  SELECT reading_id, f_device, f_time, f_amp, f_vol, f_temp, f_rate,
         least(1024, greatest(0, floor(32 * (f_temp - 40)))) / 1024.0 AS p
  FROM v WHERE f_time BETWEEN TIMESTAMP '2026-12-31 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'
),
sc AS (
  SELECT *, CAST(p >= 0.5 AS INTEGER) AS flag,
         CASE WHEN p <= 0.3 THEN 'low' WHEN p <= 0.6 THEN 'medium' WHEN p <= 0.8 THEN 'high' ELSE 'extreme' END AS risk_level
  FROM s
),
txt AS (
  SELECT list_name, regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS device_id, line_no
  FROM device_lists WHERE list_name LIKE '%.txt'
),
csv0 AS (SELECT list_name, line_no, regexp_replace(line, '\r$', '') AS l FROM device_lists WHERE list_name LIKE '%.csv' AND line_no > 1),
csv AS (SELECT CASE WHEN starts_with(l, '"') THEN replace(regexp_extract(l, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    ELSE regexp_extract(l, '^([^,]*)', 1) END AS device_id FROM csv0),
roster AS (SELECT device_id FROM txt WHERE device_id <> '' UNION SELECT device_id FROM csv WHERE device_id <> ''),
dev AS (
  SELECT f_device AS device_id, count(*) AS n, sum(flag) AS faults, avg(p) AS avg_p, max(p) AS max_p,
         count_if(risk_level = 'high') AS high, count_if(risk_level = 'extreme') AS extreme,
         max(CASE WHEN abs(f_amp) = 'inf'::DOUBLE OR abs(f_vol) = 'inf'::DOUBLE OR abs(f_temp) = 'inf'::DOUBLE OR abs(f_rate) = 'inf'::DOUBLE THEN 1 ELSE 0 END) AS bad
  FROM sc GROUP BY f_device
),
rs AS (
  SELECT r.device_id,
         coalesce(n, 0) AS total_records,
         CASE WHEN bad = 0 THEN faults ELSE 0 END AS fault_predictions,
         CASE WHEN bad = 0 THEN avg_p ELSE 0.0 END AS avg_fault_probability,
         CASE WHEN bad = 0 THEN max_p ELSE 0.0 END AS max_fault_probability,
         CASE WHEN bad = 0 THEN high ELSE 0 END AS high_risk_count,
         CASE WHEN bad = 0 THEN extreme ELSE 0 END AS extreme_risk_count,
         CASE WHEN n IS NULL THEN 'no_data' WHEN bad = 0 THEN 'ok' ELSE 'failed' END AS status
  FROM roster r LEFT JOIN dev d ON d.device_id = r.device_id
)
SELECT device_id, max_fault_probability AS fault_probability, avg_fault_probability, extreme_risk_count
FROM rs WHERE status = 'ok' AND max_fault_probability >= 0.8
