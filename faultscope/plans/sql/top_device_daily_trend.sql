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
m AS (SELECT f_device, avg(p) AS mp FROM sc GROUP BY f_device),
t AS (SELECT f_device, CAST(row_number() OVER (ORDER BY mp DESC, f_device) AS INTEGER) AS device_rank FROM m QUALIFY device_rank <= 5)
SELECT sc.f_device AS device_id, CAST(f_time AS DATE) AS day, t.device_rank, avg(p) AS avg_fault_probability, count(*) AS row_count
FROM sc JOIN t USING (f_device) GROUP BY 1, 2, 3
