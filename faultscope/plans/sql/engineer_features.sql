WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
s AS (SELECT * FROM v WHERE f_time BETWEEN TIMESTAMP '2026-12-25 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'),
bad AS (
  SELECT f_device FROM s GROUP BY f_device
  HAVING max(CASE WHEN abs(f_amp) = 'inf'::DOUBLE OR abs(f_vol) = 'inf'::DOUBLE OR abs(f_temp) = 'inf'::DOUBLE OR abs(f_rate) = 'inf'::DOUBLE THEN 1 ELSE 0 END) = 1
),
x AS (SELECT * FROM s WHERE f_device NOT IN (SELECT f_device FROM bad))
SELECT reading_id, f_device, f_time,
       CAST(coalesce(last_value(f_run_signal IGNORE NULLS) OVER wu, 0) AS INTEGER) AS f_run_signal,
       f_amp, f_vol, f_temp, f_rate,
       CAST(hour(f_time) AS INTEGER) AS hour, CAST(isodow(f_time) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow(f_time) - 1 >= 5 AS INTEGER) AS is_weekend, CAST(hour(f_time) >= 22 OR hour(f_time) <= 6 AS INTEGER) AS is_night,
       epoch_us(f_time - min(f_time) OVER d) / 3.6e9 AS time_since_start,
       avg(f_amp) OVER w5 AS f_amp_ma5, avg(f_vol) OVER w5 AS f_vol_ma5, avg(f_temp) OVER w5 AS f_temp_ma5, avg(f_rate) OVER w5 AS f_rate_ma5,
       coalesce(stddev_samp(f_amp) OVER w5, 0) AS f_amp_std5, coalesce(stddev_samp(f_vol) OVER w5, 0) AS f_vol_std5,
       coalesce(stddev_samp(f_temp) OVER w5, 0) AS f_temp_std5, coalesce(stddev_samp(f_rate) OVER w5, 0) AS f_rate_std5,
       coalesce(f_amp - lag(f_amp) OVER w, 0) AS f_amp_change, coalesce(f_vol - lag(f_vol) OVER w, 0) AS f_vol_change,
       coalesce(f_temp - lag(f_temp) OVER w, 0) AS f_temp_change, coalesce(f_rate - lag(f_rate) OVER w, 0) AS f_rate_change,
       f_amp - avg(f_amp) OVER d AS f_amp_dev, f_vol - avg(f_vol) OVER d AS f_vol_dev,
       f_temp - avg(f_temp) OVER d AS f_temp_dev, f_rate - avg(f_rate) OVER d AS f_rate_dev,
       f_amp * f_vol AS power, f_temp / (f_amp + 1e-8) AS temp_amp_ratio, f_rate / (f_amp * f_vol + 1e-8) AS efficiency
FROM x
WINDOW d AS (PARTITION BY f_device),
       w AS (PARTITION BY f_device ORDER BY f_time, reading_id),
       wu AS (PARTITION BY f_device ORDER BY f_time, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY f_device ORDER BY f_time, reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
