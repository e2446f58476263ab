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
lp AS (
SELECT device_id, reading_id, ts, fault_probability, is_fault_predicted, risk_level FROM (
  SELECT f_device AS device_id, reading_id, f_time AS ts, p AS fault_probability, flag AS is_fault_predicted, risk_level,
         row_number() OVER (PARTITION BY f_device ORDER BY f_time DESC, reading_id DESC) AS rn
  FROM sc
) WHERE rn = 1
)
SELECT device_id,
       CAST(json_object('device_id', device_id, 'timestamp', strftime(ts, '%Y-%m-%d %H:%M:%S'),
                        'fault_probability', fault_probability, 'risk_level', risk_level,
                        'is_fault_predicted', is_fault_predicted = 1,
                        'prediction', CASE WHEN is_fault_predicted = 1 THEN 'fault' ELSE 'normal' END) AS VARCHAR) AS record,
       fault_probability >= 0.8 AS alert
FROM lp
