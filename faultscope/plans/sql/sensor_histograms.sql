WITH v AS (
  SELECT DISTINCT * FROM readings
  WHERE f_device IS NOT NULL AND f_time IS NOT NULL
    AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
    AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
),
s AS (SELECT * FROM v WHERE f_time BETWEEN TIMESTAMP '2026-12-02 00:00:00' AND TIMESTAMP '2027-01-01 00:00:00'),
bad AS (
  SELECT f_device FROM s GROUP BY f_device
  HAVING max(CASE WHEN abs(f_amp) = 'inf'::DOUBLE OR abs(f_vol) = 'inf'::DOUBLE OR abs(f_temp) = 'inf'::DOUBLE OR abs(f_rate) = 'inf'::DOUBLE THEN 1 ELSE 0 END) = 1
),
l AS (
  SELECT f_device AS device_id, 'f_amp' AS sensor, f_amp AS x FROM s WHERE f_device NOT IN (SELECT f_device FROM bad)
  UNION ALL SELECT f_device, 'f_vol', f_vol FROM s WHERE f_device NOT IN (SELECT f_device FROM bad)
  UNION ALL SELECT f_device, 'f_temp', f_temp FROM s WHERE f_device NOT IN (SELECT f_device FROM bad)
  UNION ALL SELECT f_device, 'f_rate', f_rate FROM s WHERE f_device NOT IN (SELECT f_device FROM bad)
),
r AS (
  SELECT device_id, sensor,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS low,
         CASE WHEN min(x) = max(x) THEN 1.0 / 50 ELSE (max(x) - min(x)) / 50 END AS w
  FROM l GROUP BY device_id, sensor
),
b AS (
  SELECT device_id, sensor, CAST(g.generate_series AS INTEGER) AS bin,
         low + g.generate_series * w AS bin_low, low + (g.generate_series + 1) * w AS bin_high
  FROM r, generate_series(0, 49) g
),
g AS (
  SELECT l.device_id, l.sensor, x, low, w, CAST(floor((x - low) / w) AS INTEGER) AS guess
  FROM l JOIN r USING (device_id, sensor)
),
c AS (
  SELECT device_id, sensor,
         least(49, greatest(0, CASE WHEN x < low + guess * w THEN guess - 1
                                    WHEN x >= low + (guess + 1) * w THEN guess + 1 ELSE guess END)) AS bin
  FROM g
)
SELECT b.device_id, b.sensor, b.bin, b.bin_low, b.bin_high, count(c.bin) AS row_count
FROM b LEFT JOIN c USING (device_id, sensor, bin)
GROUP BY b.device_id, b.sensor, b.bin, b.bin_low, b.bin_high
