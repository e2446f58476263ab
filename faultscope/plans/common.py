"""Shared slices of the jobs: valid readings of a time window, scored readings, rosters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.scoring import temperature_score, ts_literal, with_score
from faultscope.operators.selection import filter_lookback, filter_time_range
from faultscope.sources.readings import is_valid
from faultscope.sources.rosters import parse_device_list_txt, roster_ids
from faultscope.sources.tables import read_device_lists, read_readings

# The clock of the scheduled report jobs. Every job takes ``as_of`` explicitly
# so that a rerun sees exactly the same slice; this is the default of the
# current reporting period (the landed tables end at it).
AS_OF = datetime(2027, 1, 1, 0, 0, 0)

# Columns most jobs need from a reading.
CORE_COLUMNS = ["reading_id", "f_device", "f_time", "f_amp", "f_vol", "f_temp", "f_rate"]


def valid_slice(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] = CORE_COLUMNS,
    days: float | None = None,
    as_of: datetime = AS_OF,
    start=None,
    end=None,
    until: datetime | None = None,
) -> DataFrame:
    """Valid readings of a time window, one row per reading_id, with the given columns.

    The window is a lookback of ``days`` up to ``as_of``, else a ``start``/``end``
    range, else everything up to ``until``, else all readings.

    The time filter runs before deduplication: copies of a reading share its
    time, so this is equivalent, and it lets the filter reach the parquet scan
    and keeps the deduplication shuffle to the window's rows and columns.
    Copies are identical rows, so deduplication is a ``distinct`` of the
    selected columns: a hash aggregation with a map-side pass, and one whose
    plan other branches of the same job can reuse (its columns cannot be
    pruned away per branch).
    """
    raw = read_readings(spark, data_dir)
    if days is not None:
        raw = filter_lookback(raw, days, as_of)
    elif start is not None or end is not None:
        raw = filter_time_range(raw, start, end)
    elif until is not None:
        raw = raw.filter(F.col("f_time") <= ts_literal(until))
    return raw.filter(is_valid()).select(*dict.fromkeys(columns)).distinct()


def scored_slice(
    spark: SparkSession,
    data_dir: str,
    days: float,
    as_of: datetime = AS_OF,
    scorer: Column | None = None,
    columns: list[str] = CORE_COLUMNS,
) -> DataFrame:
    """Valid readings of the last ``days`` up to ``as_of``, scored with a column scorer.

    The default scorer is the model-free temperature score, which keeps the
    report jobs reproducible without a trained model.
    """
    rows = valid_slice(spark, data_dir, columns, days=days, as_of=as_of)
    return with_score(rows, temperature_score() if scorer is None else scorer)


def txt_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct IDs of all plain-text rosters (column ``device_id``)."""
    return parse_device_list_txt(read_device_lists(spark, data_dir)).select("device_id").distinct()


def all_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct IDs of all rosters, text and CSV (column ``device_id``)."""
    return roster_ids(read_device_lists(spark, data_dir))
