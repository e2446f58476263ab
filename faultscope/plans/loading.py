"""Loading jobs: landing, completeness, selection windows, rosters and the load profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import selection
from faultscope.plans.common import AS_OF, CORE_COLUMNS, txt_roster, valid_slice
from faultscope.session import run_folder
from faultscope.sources import readings as readings_src
from faultscope.sources import rosters
from faultscope.sources.tables import read_device_lists, read_readings


def ingest_readings(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Land the raw readings as a validated, deduplicated table; invalid rows go to a quarantine.

    Without explicit targets, a new folder below the session's checkpoint
    folder receives both tables.
    """
    if clean_path is None or quarantine_path is None:
        base = run_folder(spark, "ingest")
        clean_path = clean_path or os.path.join(base, "readings_clean")
        quarantine_path = quarantine_path or os.path.join(base, "readings_quarantine")
    return readings_src.ingest_readings(read_readings(spark, data_dir), clean_path, quarantine_path)


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings as the source query returns them: ten columns, copies kept."""
    return readings_src.complete_readings(read_readings(spark, data_dir))


def filter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the devices named in the plain-text rosters (all readings if none are named)."""
    rows = valid_slice(spark, data_dir, CORE_COLUMNS, as_of=None)
    return selection.filter_devices(rows, txt_roster(spark, data_dir)).select(*CORE_COLUMNS)


def readings_in_range(spark: SparkSession, data_dir: str, start="2026-12-01 00:00:00",
                      end="2026-12-07 23:59:59") -> DataFrame:
    """Valid readings with start <= f_time <= end (bounds cut to whole seconds, either optional)."""
    return valid_slice(spark, data_dir, CORE_COLUMNS, start=start, end=end)


def readings_lookback(spark: SparkSession, data_dir: str, days: float = 7, as_of=AS_OF) -> DataFrame:
    """Valid readings of the last ``days`` (fractional allowed) up to ``as_of``."""
    return valid_slice(spark, data_dir, CORE_COLUMNS, days=days, as_of=as_of)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, first and last event time, and distinct devices of all valid readings."""
    return selection.load_profile(valid_slice(spark, data_dir, ["reading_id", "f_device", "f_time"]))


def newest_readings(spark: SparkSession, data_dir: str, n: int = 10_000, as_of=AS_OF) -> DataFrame:
    """The n newest valid readings up to ``as_of`` with their position (n = 0: all)."""
    rows = valid_slice(spark, data_dir, CORE_COLUMNS, until=as_of)
    return selection.newest_readings(rows, n).select(*CORE_COLUMNS, "position")


def active_devices(spark: SparkSession, data_dir: str, as_of=AS_OF, row_limit: int | None = 10_000,
                   max_devices: int | None = 100) -> DataFrame:
    """Devices seen in the newest readings of the last day, most recent first, capped like the reports."""
    rows = valid_slice(spark, data_dir, ["reading_id", "f_device", "f_time"], days=1, as_of=as_of)
    return selection.active_devices(rows, as_of, 1.0, row_limit, max_devices).select(
        "device_id", "last_time", "position"
    )


def parse_device_list_txt(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs of the plain-text rosters, one row per (list, ID) with the first line it occurs on."""
    return rosters.parse_device_list_txt(read_device_lists(spark, data_dir))


def parse_device_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs of the CSV rosters, one row per (list, ID) with the first line it occurs on."""
    return rosters.parse_device_list_csv(read_device_lists(spark, data_dir))
