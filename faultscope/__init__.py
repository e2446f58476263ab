"""faultscope: fault-risk analytics for equipment telemetry on Apache Spark.

The package turns landed sensor readings (current, voltage, temperature and
speed per device) into per-device time-series features, labels faults by
rule, trains and evaluates a boosted-tree classifier with Spark MLlib, scores
a whole fleet in one job and rolls the scores up into risk reports, trends
and a restart-safe alert stream.

Layout:

* ``sources``    -- table readers with declared schemas, the validated reading
  table, device roster parsing, and sinks (CSV, alert log, monitor log, state).
* ``functions``  -- column expressions: scores, risk bands, calendar and
  derived features, JSON records and log lines.
* ``operators``  -- DataFrame -> DataFrame building blocks: selection,
  skew-safe device windows, features, labels, sampling, fleet and history
  summaries, distributions, metrics, alert suppression, the model.
* ``plans``      -- the jobs a data team schedules, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming``  -- Structured Streaming versions of the monitor and alerts.
"""

__all__ = ["session", "schema"]
