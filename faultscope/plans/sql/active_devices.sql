WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
r AS (
  SELECT reading_id, f_device, f_time FROM v
  WHERE f_time BETWEEN TIMESTAMP '2026-12-31 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'
  ORDER BY f_time DESC, reading_id DESC LIMIT 10000
),
d AS (SELECT f_device AS device_id, max(f_time) AS last_time FROM r GROUP BY f_device)
SELECT * FROM (
  SELECT device_id, last_time, CAST(row_number() OVER (ORDER BY last_time DESC, device_id) AS INTEGER) AS position FROM d
) WHERE position <= 100
