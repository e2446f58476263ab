WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
s AS (
  SELECT reading_id, f_device, f_time, f_amp, f_vol, f_temp, f_rate,
         least(1024, greatest(0, floor(32 * (f_temp - 40)))) / 1024.0 AS p
  FROM v WHERE f_time BETWEEN TIMESTAMP '2026-12-02 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'
),
sc AS (
  SELECT *, CAST(p >= 0.5 AS INTEGER) AS flag,
         CASE WHEN p <= 0.3 THEN 'low' WHEN p <= 0.6 THEN 'medium' WHEN p <= 0.8 THEN 'high' ELSE 'extreme' END AS risk_level
  FROM s
),
q AS (SELECT f_device AS device_id, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
      FROM sc GROUP BY f_device)
SELECT q.device_id, q1, median, q3,
       min(CASE WHEN p >= q1 - 1.5 * (q3 - q1) THEN p END) AS whisker_low,
       max(CASE WHEN p <= q3 + 1.5 * (q3 - q1) THEN p END) AS whisker_high,
       count_if(p < q1 - 1.5 * (q3 - q1) OR p > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN sc ON sc.f_device = q.device_id GROUP BY q.device_id, q1, median, q3
