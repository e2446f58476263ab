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
r AS (SELECT min(p) AS lo, max(p) AS hi FROM sc),
e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS low,
             CASE WHEN lo = hi THEN 1.0 / 50 ELSE (hi - lo) / 50 END AS w FROM r WHERE lo IS NOT NULL),
b AS (SELECT CAST(g.generate_series AS INTEGER) AS bin, low + g.generate_series * w AS bin_low, low + (g.generate_series + 1) * w AS bin_high
      FROM e, generate_series(0, 49) g),
g AS (SELECT p, low, w, CAST(floor((p - low) / w) AS INTEGER) AS guess FROM sc, e),
c AS (SELECT least(49, greatest(0, CASE WHEN p < low + guess * w THEN guess - 1
                                        WHEN p >= low + (guess + 1) * w THEN guess + 1 ELSE guess END)) AS bin FROM g)
SELECT b.bin, b.bin_low, b.bin_high, count(c.bin) AS row_count FROM b LEFT JOIN c USING (bin)
GROUP BY b.bin, b.bin_low, b.bin_high
