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
h AS (
SELECT f_device AS device_id, count(*) AS total_records, min(f_time) AS first_time, max(f_time) AS last_time,
       sum(flag) AS fault_predictions, avg(flag) AS fault_rate, avg(p) AS avg_fault_probability, max(p) AS max_fault_probability,
       MAP {'low': count_if(risk_level = 'low'), 'medium': count_if(risk_level = 'medium'),
            'high': count_if(risk_level = 'high'), 'extreme': count_if(risk_level = 'extreme')} AS risk_distribution
FROM sc GROUP BY f_device
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_fault_probability DESC, device_id) AS INTEGER) AS rank,
       avg_fault_probability > 0.5 AS chronic
FROM h
