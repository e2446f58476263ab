WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
s AS (SELECT * FROM v WHERE f_time BETWEEN TIMESTAMP '2026-12-25 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'),
c AS (
  SELECT *, f_temp - lag(f_temp) OVER w AS f_temp_change, f_amp - lag(f_amp) OVER w AS f_amp_change
  FROM s WINDOW w AS (PARTITION BY f_device ORDER BY f_time, reading_id)
),
t AS (
  SELECT quantile_cont(f_temp, 0.02) AS temp_q02, quantile_cont(f_temp, 0.98) AS temp_q98,
         quantile_cont(f_amp, 0.98) AS amp_q98, quantile_cont(f_rate, 0.02) AS rate_q02,
         (SELECT quantile_cont(abs(f_temp_change), 0.95) FROM c WHERE f_temp_change IS NOT NULL AND NOT isnan(f_temp_change)) AS temp_change_q95,
         (SELECT quantile_cont(abs(f_amp_change), 0.95) FROM c WHERE f_amp_change IS NOT NULL AND NOT isnan(f_amp_change)) AS amp_change_q95
  FROM c
),
l AS (
  SELECT c.reading_id, c.f_device, c.f_temp,
         CAST(coalesce(f_err_code IS NOT NULL AND f_err_code <> '0', false) AS INTEGER) AS by_error,
         CAST(coalesce(f_alarm = '1', false) AS INTEGER) AS by_alarm,
         CAST(f_temp > temp_q98 OR f_temp < temp_q02 OR f_amp > amp_q98 OR f_rate < rate_q02 AS INTEGER) AS by_level,
         CAST(coalesce(abs(f_temp_change) > temp_change_q95 AND NOT isnan(f_temp_change), false)
              OR coalesce(abs(f_amp_change) > amp_change_q95 AND NOT isnan(f_amp_change), false) AS INTEGER) AS by_change
  FROM c, t
),
lab AS (SELECT *, CAST(by_error + by_alarm + by_level + by_change > 0 AS INTEGER) AS is_fault FROM l)
SELECT reading_id, f_device, by_error, by_alarm, by_level, by_change, is_fault FROM lab
