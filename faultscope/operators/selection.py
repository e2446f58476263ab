"""Row selection: device filters, time ranges, lookbacks, newest rows and active devices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.metrics import in_ranges
from faultscope.functions.scoring import as_datetime, lookback_start, ts_literal


def filter_devices(readings: DataFrame, devices: DataFrame | list[str] | str | None) -> DataFrame:
    """Readings of the named devices; IDs compare exactly (case and spaces count).

    ``devices`` is one ID, a list, or a one-column DataFrame of IDs (for
    example a parsed roster). An empty or missing value means no filter. A
    DataFrame roster is joined with a left semi join, so a device listed
    several times still yields each reading once; the optimizer broadcasts
    the roster when it is small and shuffles otherwise.
    """
    if devices is None:
        return readings
    if isinstance(devices, str):
        return readings.filter(F.col("f_device") == devices)
    if isinstance(devices, (list, tuple, set)):
        ids = list(devices)
        return readings if not ids else readings.filter(F.col("f_device").isin(ids))
    ids = devices.select(F.col(devices.columns[0]).alias("f_device")).filter(F.col("f_device").isNotNull())
    if ids.isEmpty():
        return readings
    return readings.join(ids.distinct(), "f_device", "left_semi")


def _second(value: datetime | str) -> datetime:
    return as_datetime(value).replace(microsecond=0)


def filter_time_range(readings: DataFrame, start=None, end=None, time_col: str = "f_time") -> DataFrame:
    """Readings with ``start <= time <= end``; bounds are cut to whole seconds, either may be absent."""
    cond: Column | None = None
    if start is not None:
        cond = F.col(time_col) >= ts_literal(_second(start))
    if end is not None:
        c = F.col(time_col) <= ts_literal(_second(end))
        cond = c if cond is None else cond & c
    return readings if cond is None else readings.filter(cond)


def filter_lookback(readings: DataFrame, days: float, as_of, time_col: str = "f_time") -> DataFrame:
    """Readings with ``as_of - days <= time <= as_of``; ``days`` may be fractional.

    ``as_of`` is an explicit clock, so reruns see the same slice, and it also
    bounds the slice from above (clocks set ahead are excluded). A lookback
    takes the place of any start/end range.
    """
    lo = lookback_start(as_of, days)
    return readings.filter(
        (F.col(time_col) >= ts_literal(lo)) & (F.col(time_col) <= ts_literal(as_datetime(as_of)))
    )


def with_position(df: DataFrame, order: list[Column], limit: int | None, name: str = "position") -> DataFrame:
    """The first ``limit`` rows in ``order`` with their 1-based position; all rows when ``limit`` is falsy.

    A bounded top-N runs as a per-partition top-N merged on one task, so only
    ``limit`` rows ever meet. Without a limit the rows are dealt into stored
    ranges of the sort key, each range counts its rows, a table with one row per
    range turns the counts into offsets, and a row number within the range
    completes the position -- no task ever holds more than one range. Equal
    sort keys fall into the same range, so ties are numbered consistently.
    """
    if limit:
        top = df.orderBy(*order).limit(int(limit))
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranged = in_ranges(df, order, "__pid")
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    local = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("long")).drop("__pid", "__rn", "__off")


def newest_readings(readings: DataFrame, n: int | None, as_of=None) -> DataFrame:
    """The ``n`` newest readings up to ``as_of`` (ties to the larger ``reading_id``), with position 1 = newest.

    ``n`` of 0 or None means all readings.
    """
    if as_of is not None:
        readings = readings.filter(F.col("f_time") <= ts_literal(as_datetime(as_of)))
    return with_position(readings, [F.col("f_time").desc(), F.col("reading_id").desc()], n)


def active_devices(
    readings: DataFrame,
    as_of,
    lookback_days: float = 1.0,
    row_limit: int | None = 10_000,
    max_devices: int | None = 100,
) -> DataFrame:
    """Devices seen in the newest readings of the lookback, most recent first.

    Mirrors the discovery step of the reports: take the ``row_limit`` newest
    readings of ``[as_of - lookback, as_of]``, keep their distinct devices by
    newest time (ties by device ID), and return the first ``max_devices``.
    Either cap may be switched off with None or 0; with ``row_limit`` off the
    newest time per device is a partial aggregation, safe for hot devices.
    """
    recent = filter_lookback(readings, lookback_days, as_of).select("reading_id", "f_device", "f_time")
    if row_limit:
        recent = recent.orderBy(F.col("f_time").desc(), F.col("reading_id").desc()).limit(int(row_limit))
    per_device = recent.groupBy(F.col("f_device").alias("device_id")).agg(F.max("f_time").alias("last_time"))
    ranked = with_position(per_device, [F.col("last_time").desc(), F.col("device_id").asc()], max_devices)
    return ranked.withColumn("position", F.col("position").cast("int"))


def load_profile(readings: DataFrame) -> DataFrame:
    """One row: reading count, first and last event time, and distinct devices."""
    return readings.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("f_time").alias("first_time"),
        F.max("f_time").alias("last_time"),
        F.countDistinct("f_device").cast("long").alias("device_count"),
    )


_EPOCH_TEXT = "1970-01-01 00:00:00"


def assign_ticks(rows: DataFrame, lookback_hours: float, interval_hours: float, time_col: str = "f_time") -> DataFrame:
    """Add ``tick_time``: each monitor tick whose window ``[T - lookback, T)`` holds the reading.

    Ticks lie on a grid of ``interval_hours`` from the epoch. With lookback
    equal to the interval every reading gets one tick (tumbling windows); a
    longer lookback gives it several (sliding windows). Readings of broken
    clocks, also from before the epoch, get the ticks of the time they state.
    """
    step_us = int(round(interval_hours * 3_600_000_000))
    span_us = int(round(lookback_hours * 3_600_000_000))
    if span_us < step_us:
        raise ValueError("the lookback must be at least the interval")
    epoch = F.lit(_EPOCH_TEXT).cast("timestamp_ntz")
    t_us = F.timestamp_diff("MICROSECOND", epoch, F.col(time_col))
    first_tick = (F.floor(t_us / F.lit(step_us)) + 1) * F.lit(step_us)
    # The last tick T on the grid with T - span <= t, i.e. T <= t + span.
    last_tick = F.floor((t_us + F.lit(span_us)) / F.lit(step_us)) * F.lit(step_us)
    ticks = F.sequence(first_tick.cast("long"), last_tick.cast("long"), F.lit(step_us).cast("long"))
    return (
        rows.withColumn("__tick_us", F.explode(ticks))
        .withColumn("tick_time", F.timestamp_add("MICROSECOND", F.col("__tick_us"), epoch))
        .drop("__tick_us")
    )
