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
lab AS (SELECT *, CAST(by_error + by_alarm + by_level + by_change > 0 AS INTEGER) AS is_fault FROM l),
sc AS (SELECT reading_id, is_fault, least(1024, greatest(0, floor(32 * (f_temp - 40)))) / 1024.0 AS p FROM lab),
m AS (
  SELECT count_if(is_fault = 1 AND p >= 0.5)::DOUBLE AS tp, count_if(is_fault = 0 AND p >= 0.5)::DOUBLE AS fp,
         count_if(is_fault = 1 AND p < 0.5)::DOUBLE AS fn, count_if(is_fault = 0 AND p < 0.5)::DOUBLE AS tn FROM sc
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
            CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM m
),
g AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
            tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM g
UNION ALL SELECT '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM g
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM g
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM g
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (f1_0 * s0 + f1_1 * s1) / n ELSE 0 END, CAST(n AS BIGINT) FROM g
