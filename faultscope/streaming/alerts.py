"""The alert stream: monitor-log rows in, suppressed alerts and alert-log lines out, restart-safe.

Monitor-log files are read as a file stream in arrival order. Candidates
(status ``ok`` and peak probability at the threshold) are folded per device
with ``applyInPandasWithState``: a candidate whose tick is not later than the
latest tick already taken for the device is ignored (so a re-delivered or
rewritten row never alerts twice), and a taken candidate is emitted when the
device has no emitted alert, more than ``cooldown`` seconds have passed since
the last emitted one, or its peak probability exceeds ``escalation`` times
the last emitted peak. Only an emit changes the alert part of the state.

State lives in the query's checkpoint, so stopping and restarting between
any two micro-batches gives the same alerts. Each micro-batch writes its
alerts and alert-log lines into folders named by the batch id, overwriting
on replay, so sinks are idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faultscope.functions.records import alert_line
from faultscope.operators.alerts import emission_rule
from faultscope.schema import MONITOR_LOG_SCHEMA
from faultscope.session import path_exists

STREAM_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("tick_time", T.TimestampNTZType()),
        T.StructField("fault_probability", T.DoubleType()),
        T.StructField("avg_fault_probability", T.DoubleType()),
        T.StructField("extreme_risk_count", T.LongType()),
        T.StructField("log_id", T.LongType()),
    ]
)

# Per device: latest tick taken, and tick and peak of the last emitted alert
# (ticks as microseconds since the epoch). A device's first candidate is always emitted, so a saved state has all three.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_taken_us", T.LongType()),
        T.StructField("last_emit_us", T.LongType()),
        T.StructField("last_emit_p", T.DoubleType()),
    ]
)


def _fold(cooldown_us: int, escalation: float, always_alert: float | None = None):
    should_emit = emission_rule(cooldown_us, escalation, always_alert)

    def fold(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            last_taken, last_emit, last_p = state.get
        else:
            last_taken, last_emit, last_p = None, None, 0.0
        batch = pd.concat(list(pdfs), ignore_index=True)
        batch = batch.sort_values(["written_at", "log_id"], kind="mergesort")
        ticks = batch["tick_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        probs = batch["max_fault_probability"].to_numpy(dtype=float)
        keep = np.zeros(len(batch), dtype=bool)
        for i in range(len(batch)):
            if last_taken is not None and ticks[i] <= last_taken:
                continue
            last_taken = int(ticks[i])
            if should_emit(int(ticks[i]), float(probs[i]), last_emit, last_p):
                keep[i] = True
                last_emit, last_p = int(ticks[i]), float(probs[i])
        state.update((last_taken, last_emit, last_p))
        if not keep.any():
            return
        out = batch.loc[keep]
        yield pd.DataFrame(
            {
                "device_id": out["device_id"],
                "tick_time": out["tick_time"],
                "fault_probability": out["max_fault_probability"],
                "avg_fault_probability": out["avg_fault_probability"],
                "extreme_risk_count": out["extreme_risk_count"].astype("int64"),
                "log_id": out["log_id"].astype("int64"),
            }
        )

    return fold


def alert_stream(log_stream: DataFrame, threshold: float = 0.8, cooldown_seconds: int = 3600,
                 escalation: float = 1.2, always_alert: float | None = None) -> DataFrame:
    """Streaming DataFrame of emitted alerts from a streaming monitor log (rule as in batch replay)."""
    candidates = log_stream.filter(
        (F.col("status") == "ok") & (F.col("max_fault_probability") >= F.lit(threshold))
    )
    return candidates.groupBy("device_id").applyInPandasWithState(
        _fold(cooldown_seconds * 1_000_000, escalation, always_alert),
        STREAM_ALERT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The monitor log as a file stream (a folder or a glob of parquet files)."""
    reader = spark.readStream.schema(MONITOR_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_alert_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    threshold: float = 0.8,
    cooldown_seconds: int = 3600,
    escalation: float = 1.2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the monitor-log files available now, in micro-batches, and stop.

    ``out_dir`` holds the checkpoint, ``alerts`` (parquet) and ``alert_log``
    (text lines); rerunning with the same ``out_dir`` resumes where it
    stopped and only reads files that arrived since.
    """
    alerts = alert_stream(read_log_stream(spark, source, max_files_per_trigger), threshold, cooldown_seconds,
                          escalation)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "alerts", f"batch={batch_id}"))
        batch.select(alert_line().alias("line")).write.mode("overwrite").text(
            os.path.join(out_dir, "alert_log", f"batch={batch_id}")
        )
        batch.unpersist()

    (
        alerts.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts written by the stream so far."""
    path = os.path.join(out_dir, "alerts")
    if not path_exists(spark, path):
        return spark.createDataFrame([], STREAM_ALERT_SCHEMA)
    return spark.read.schema(STREAM_ALERT_SCHEMA).parquet(path).select(*STREAM_ALERT_SCHEMA.fieldNames())
