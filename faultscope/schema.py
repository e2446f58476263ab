"""Declared schemas and fixed vocabularies of the telemetry workload."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sensor reading as landed.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("f_device", T.StringType(), True),
        T.StructField("f_err_code", T.StringType(), True),
        T.StructField("f_run_signal", T.IntegerType(), True),
        T.StructField("f_time", T.TimestampNTZType(), True),
        T.StructField("f_amp", T.DoubleType(), True),
        T.StructField("f_vol", T.DoubleType(), True),
        T.StructField("f_temp", T.DoubleType(), True),
        T.StructField("f_rate", T.DoubleType(), True),
        T.StructField("f_alarm", T.StringType(), True),
        T.StructField("f_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

DEVICE_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ALERT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType(), False),
        T.StructField("last_alert_time", T.TimestampNTZType(), False),
        T.StructField("last_fault_probability", T.DoubleType(), False),
    ]
)

MONITOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("tick_time", T.TimestampNTZType(), False),
        T.StructField("device_id", T.StringType(), False),
        T.StructField("total_records", T.LongType(), False),
        T.StructField("fault_predictions", T.LongType(), False),
        T.StructField("avg_fault_probability", T.DoubleType(), False),
        T.StructField("max_fault_probability", T.DoubleType(), False),
        T.StructField("high_risk_count", T.LongType(), False),
        T.StructField("extreme_risk_count", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "device_lists": DEVICE_LISTS_SCHEMA,
    "alert_state": ALERT_STATE_SCHEMA,
    "monitor_log": MONITOR_LOG_SCHEMA,
}

# The four sensors: current (A), voltage (V), temperature (deg C), speed (rpm).
SENSORS = ["f_amp", "f_vol", "f_temp", "f_rate"]

# The ten columns of the source query (everything but the landing time).
SOURCE_COLUMNS = [
    "reading_id", "f_device", "f_err_code", "f_run_signal", "f_time",
    "f_amp", "f_vol", "f_temp", "f_rate", "f_alarm", "f_name",
]

# Model inputs, in the fixed order the classifier is trained and scored with.
FEATURE_COLUMNS = [
    "f_run_signal", "f_amp", "f_vol", "f_temp", "f_rate",
    "hour", "day_of_week", "is_weekend", "is_night",
    "time_since_start",
    "f_amp_ma5", "f_vol_ma5", "f_temp_ma5", "f_rate_ma5",
    "f_amp_std5", "f_vol_std5", "f_temp_std5", "f_rate_std5",
    "f_amp_change", "f_vol_change", "f_temp_change", "f_rate_change",
    "f_amp_dev", "f_vol_dev", "f_temp_dev", "f_rate_dev",
    "power", "temp_amp_ratio", "efficiency",
]

# Per-reading risk bands in order; upper edges are inclusive (p = 0 is low).
RISK_BANDS = ["low", "medium", "high", "extreme"]
RISK_BAND_EDGES = [0.3, 0.6, 0.8]

# Device status after a scoring run and device tiers of the fleet report.
STATUSES = ["ok", "no_data", "failed"]
TIERS = ["high", "medium", "low", "no_data", "failed"]
