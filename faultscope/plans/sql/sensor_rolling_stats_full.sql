WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
)
SELECT reading_id, f_device, f_time,
       avg(f_amp) OVER w5 AS f_amp_ma5, avg(f_vol) OVER w5 AS f_vol_ma5, avg(f_temp) OVER w5 AS f_temp_ma5, avg(f_rate) OVER w5 AS f_rate_ma5,
       stddev_samp(f_amp) OVER w5 AS f_amp_std5, stddev_samp(f_vol) OVER w5 AS f_vol_std5,
       stddev_samp(f_temp) OVER w5 AS f_temp_std5, stddev_samp(f_rate) OVER w5 AS f_rate_std5
FROM v WINDOW w5 AS (PARTITION BY f_device ORDER BY f_time, reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
