WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
)
SELECT * FROM (
  SELECT reading_id, f_device, f_time, f_amp, f_vol, f_temp, f_rate, row_number() OVER (ORDER BY f_time DESC, reading_id DESC) AS position
  FROM v WHERE f_time <= TIMESTAMP '2027-01-01 00:00:00'
) WHERE position <= 10000
