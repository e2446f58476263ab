SELECT reading_id, f_device, f_err_code, f_run_signal, f_time, f_amp, f_vol, f_temp, f_rate, f_alarm, f_name
FROM readings
WHERE f_device IS NOT NULL AND f_time IS NOT NULL
  AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
  AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
