"""Roster checks: which listed devices are quiet, and which only seem so because their ID is spelt otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.scoring import count_where, ts_literal
from faultscope.sources.readings import has_infinite_sensor, is_valid
from faultscope.sources.rosters import stripped

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spelling_key(device: Column) -> Column:
    """What all spellings of an ID share: no white space at the ends, letters A-Z in lower case, others as they are."""
    return F.translate(stripped(device), UPPER, LOWER)


def spellings(readings: DataFrame, as_of) -> DataFrame:
    """One row per device ID as the readings spell it: valid, rejected and infinite readings, and the last valid time.

    A reading that was delivered again counts once. This is the only pass over the readings.
    """
    valid = is_valid()
    return readings.filter(F.col("f_device").isNotNull()).distinct().groupBy(F.col("f_device").alias("spelling")).agg(
        count_where(valid).alias("valid"),
        count_where(~valid).alias("rejected"),
        count_where(valid & has_infinite_sensor()).alias("infinite"),
        F.max(F.when(valid & (F.col("f_time") <= ts_literal(as_of)), F.col("f_time"))).alias("last_time"),
    ).withColumn("key", spelling_key(F.col("spelling")))


def audit_roster(status: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """Every roster device (device_id, status) with what the whole reading history holds for it.

    last_time, rejected_readings and infinite_readings are those of the ID exactly as listed. other_spellings, in code
    point order, are IDs in the readings that differ from it only in white space at the ends or in the case of A-Z;
    other_readings counts the valid readings under them.
    """
    roster = status.select("device_id", "status", spelling_key(F.col("device_id")).alias("key"))
    same, zero = F.col("spelling") == F.col("device_id"), F.lit(0).cast("long")
    total = lambda column, condition: F.coalesce(F.sum(F.when(condition, F.col(column))), zero)
    return roster.join(spellings(readings, as_of), "key", "left").groupBy("device_id", "status").agg(
        F.max(F.when(same, F.col("last_time"))).alias("last_time"),
        total("rejected", same).alias("rejected_readings"),
        total("infinite", same).alias("infinite_readings"),
        F.sort_array(F.collect_set(F.when(~same, F.col("spelling")))).alias("other_spellings"),
        total("valid", ~same).alias("other_readings"),
    )
