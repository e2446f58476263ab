"""The reading table: completeness rules, validation, deduplication and landing.

A reading is *valid* when it names a device and a time and all four sensors
hold a number (NULL and NaN are not numbers; an infinite value is kept and
later makes its device's scoring fail). Landed copies of a reading repeat its
``reading_id`` with identical values, so one copy stands for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.schema import READINGS_SCHEMA, SENSORS, SOURCE_COLUMNS
from faultscope.session import path_exists

# Quarantine reasons, in the order they are tested; a row gets the first that applies.
QUARANTINE_REASONS = ["missing_device", "missing_time", "missing_sensor", "nan_sensor"]


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def invalid_reason() -> Column:
    """The first reason a row is not a valid reading, or NULL for a valid row."""
    return (
        F.when(F.col("f_device").isNull(), F.lit("missing_device"))
        .when(F.col("f_time").isNull(), F.lit("missing_time"))
        .when(_any([F.col(s).isNull() for s in SENSORS]), F.lit("missing_sensor"))
        .when(_any([F.isnan(s) for s in SENSORS]), F.lit("nan_sensor"))
    )


def is_valid() -> Column:
    """Row predicate of a valid reading (device, time, four sensors present and not NaN)."""
    cond = F.col("f_device").isNotNull() & F.col("f_time").isNotNull()
    for s in SENSORS:
        cond = cond & F.col(s).isNotNull() & ~F.isnan(s)
    return cond


def complete_readings(raw: DataFrame) -> DataFrame:
    """Rows of the source query: complete readings with the ten source columns, copies kept."""
    return raw.filter(is_valid()).select(*SOURCE_COLUMNS)


def valid_readings(raw: DataFrame) -> DataFrame:
    """Valid readings, one row per ``reading_id``.

    Copies are identical rows, so deduplication is a ``distinct``: a hash
    aggregation with a map-side pass. Select the needed columns before
    calling this when only some are needed.
    """
    return raw.filter(is_valid()).distinct()


def has_infinite_sensor() -> Column:
    """True when any sensor of the row is +/- infinity."""
    inf = float("inf")
    return _any([F.abs(F.col(s)) == F.lit(inf) for s in SENSORS])


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid rows, one per ``reading_id``, with the first reason that applies."""
    return (
        raw.withColumn("reason", invalid_reason())
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["reading_id"])
    )


def _read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


# One task holds the different rows of its share in memory while it drops copies.
ROWS_PER_TASK = 500_000


def _once(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` without copies, in as many tasks as they need; few rows are copies, so none are sought before the shuffle."""
    return rows.repartition(max(1, -(-rows.count() // rows_per_task)), "reading_id").distinct()


def ingest_readings(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Land raw readings: append new valid readings to ``clean_path``, invalid ones to ``quarantine_path``.

    The clean table is partitioned by event date. Copies of a reading share
    its time, hence its date partition, so the upsert only compares the
    reading ids of the dates present in this batch (partition pruning), never
    the whole history. Rerunning on the same input, or on input with added
    rows, writes no ``reading_id`` twice. Rows are brought together by date
    before writing, large dates in several tasks, so a batch adds few files to
    each date. Returns the clean table.
    """
    spark = raw.sparkSession
    cols = [f.name for f in READINGS_SCHEMA.fields]
    batch = _once(raw.filter(is_valid())).withColumn("event_date", F.to_date("f_time"))
    existing = _read_existing(spark, clean_path, T.StructType(READINGS_SCHEMA.fields + [T.StructField("event_date", T.DateType())]))
    if existing is not None:
        batch_dates = batch.select("event_date").distinct()
        seen = existing.join(batch_dates, "event_date", "left_semi").select("event_date", "reading_id")
        batch = batch.join(seen, ["event_date", "reading_id"], "left_anti")
    batch.select(*cols, "event_date").hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(clean_path)

    bad = quarantine(raw)
    bad_schema = T.StructType(READINGS_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    existing_bad = _read_existing(spark, quarantine_path, bad_schema)
    if existing_bad is not None:
        bad = bad.join(existing_bad.select("reading_id"), "reading_id", "left_anti")
    bad.select(*cols, "reason").write.mode("append").parquet(quarantine_path)

    return spark.read.parquet(clean_path).select(*cols)
