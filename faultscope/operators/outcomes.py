"""What became of alerts: the faults that machines reported after each one.

Alerts and fault reports meet in hours. Reports are counted per device and hour first, so an alert reads one
row for each whole hour of its time span, however many reports the device sent; single reports are read only
for the two hours that the span cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.scoring import count_where

HOUR_US = 3_600_000_000


def is_fault_report() -> Column:
    """Whether a reading reports a fault: an error code other than exactly ``'0'``, or the alarm ``'1'``."""
    return F.coalesce(F.col("f_err_code") != "0", F.lit(False)) | F.coalesce(F.col("f_alarm") == "1", F.lit(False))


def _microseconds(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def alert_outcomes(alerts: DataFrame, reports: DataFrame, hours: int = 24) -> DataFrame:
    """Every alert with the fault reports of its device within ``hours`` from its tick on.

    ``alerts`` holds device_id, tick_time and fault_probability, one row per device and tick; ``reports`` holds
    f_device and f_time. A report counts for every alert whose span ``[tick, tick + hours)`` holds it. Adds
    fault_reports, first_fault_time, lead_hours and confirmed; without reports the time and the lead are NULL.
    """
    hour = F.floor(_microseconds(F.col("f_time")) / HOUR_US)
    timed = reports.select(F.col("f_device").alias("device_id"), "f_time", hour.alias("hour"))
    # The first hour that a span holds as a whole, and the first one after these.
    start = _microseconds(F.col("tick_time"))
    first, last = F.ceil(start / HOUR_US), F.floor(start / HOUR_US) + hours
    spans = alerts.select("device_id", "tick_time", first.alias("first"), last.alias("last"))

    per_hour = timed.groupBy("device_id", "hour").agg(F.count("*").alias("reports"), F.min("f_time").alias("earliest"))
    whole = (spans.filter(F.col("last") > F.col("first")).select("device_id", "tick_time", F.explode(F.sequence("first", F.col("last") - 1)).alias("hour"))
             .join(per_hour, ["device_id", "hour"]).select("device_id", "tick_time", "reports", "earliest"))
    cut = (spans.filter(F.col("first") * HOUR_US != _microseconds(F.col("tick_time")))
           .select("device_id", "tick_time", F.explode(F.array(F.col("first") - 1, "last")).alias("hour"))
           .join(timed, ["device_id", "hour"])
           .filter(F.timestamp_diff("MICROSECOND", "tick_time", "f_time").between(0, hours * HOUR_US - 1))
           .select("device_id", "tick_time", F.lit(1).cast("long").alias("reports"), F.col("f_time").alias("earliest")))
    found = whole.unionByName(cut).groupBy("device_id", "tick_time").agg(
        F.sum("reports").alias("fault_reports"), F.min("earliest").alias("first_fault_time"))
    lead = F.timestamp_diff("MICROSECOND", F.col("tick_time"), F.col("first_fault_time")) / F.lit(float(HOUR_US))
    return alerts.join(found, ["device_id", "tick_time"], "left").select(
        "device_id", "tick_time", "fault_probability", F.coalesce("fault_reports", F.lit(0).cast("long")).alias("fault_reports"),
        "first_fault_time", lead.alias("lead_hours"), F.col("first_fault_time").isNotNull().alias("confirmed"))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """One row: alerts, confirmed alerts and their share (NULL without alerts)."""
    return outcomes.agg(F.count("*").alias("alerts"), count_where(F.col("confirmed")).alias("confirmed_alerts")).withColumn(
        "confirmed_share", F.try_divide("confirmed_alerts", "alerts"))


def with_covering_spans(events: DataFrame, spans: DataFrame, hours: int = 24) -> DataFrame:
    """``events`` with ``covered_by``: the labels whose spans ``[start, start + hours)`` hold the event's time.

    ``events`` holds device_id and event_time, ``spans`` device_id, start and label; every event stays one row, however
    many spans hold it. Spans of a label that start in the same hour overlap, so they count as one. What they cover of
    an hour is its beginning, its end or all of it: an event therefore meets one row, with one entry for each label.
    Labels must be few.
    """
    start, hour = _microseconds(F.col("start")), F.col("hour") * HOUR_US
    joined = spans.groupBy("device_id", "label", F.floor(start / HOUR_US).alias("first")).agg(
        F.min(start).alias("begin"), (F.max(start) + hours * HOUR_US).alias("end"))
    cells = joined.withColumn("hour", F.explode(F.sequence("first", F.floor((F.col("end") - 1) / HOUR_US))))
    covered = cells.groupBy("device_id", "hour", "label").agg(
        F.min(F.when(F.col("end") >= hour + HOUR_US, F.col("begin"))).alias("since"),
        F.max(F.when(F.col("begin") <= hour, F.col("end"))).alias("until"))
    per_hour = covered.groupBy("device_id", "hour").agg(F.collect_list(F.struct("label", "since", "until")).alias("covered"))
    time = _microseconds(F.col("event_time"))
    holds = lambda c: F.coalesce(time >= c["since"], F.lit(False)) | F.coalesce(time < c["until"], F.lit(False))
    found = F.transform(F.filter("covered", holds), lambda c: c["label"])
    return (events.withColumn("hour", F.floor(time / HOUR_US)).join(per_hour, ["device_id", "hour"], "left")
            .select(*events.columns, F.coalesce(found, F.array().cast(f"array<{spans.schema['label'].dataType.simpleString()}>")).alias("covered_by")))


def threshold_outcomes(alerts: DataFrame, ticks: DataFrame, reports: DataFrame, thresholds: list[float], hours: int = 24) -> DataFrame:
    """For each alert threshold: how many of its alerts faults confirmed, and how many fault reports it announced.

    ``alerts`` holds threshold, device_id and tick_time; ``ticks`` the (device_id, tick_time) at which a device was
    watched; ``reports`` f_device and f_time. A report follows a tick within ``hours`` from it on. Returns one row per
    threshold, also without alerts; a ratio without a denominator is NULL.
    """
    reports = reports.select(F.col("f_device").alias("device_id"), F.col("f_time").alias("event_time"))
    # A report at r follows the ticks in (r - hours, r]; times are whole microseconds.
    before = reports.select("device_id", (F.col("event_time") - F.expr(f"INTERVAL '{hours}' HOUR") + F.expr("INTERVAL '0.000001' SECOND")).alias("start"),
                            F.lit(True).alias("label"))
    sent = with_covering_spans(alerts.select("threshold", "device_id", F.col("tick_time").alias("event_time")), before, hours)
    sent = sent.groupBy("threshold").agg(F.count("*").alias("alerts"), count_where(F.size("covered_by") > 0).alias("confirmed_alerts"))

    # Watched ticks are the spans without a threshold.
    spans = alerts.select("device_id", F.col("tick_time").alias("start"), F.col("threshold").alias("label")).unionByName(
        ticks.select("device_id", F.col("tick_time").alias("start"), F.lit(None).cast("double").alias("label")))
    following = lambda label: F.count_if(F.exists("covered_by", lambda x: x.eqNullSafe(F.lit(label))))
    counted = with_covering_spans(reports, spans, hours).agg(
        following(None).alias("watched"), *[following(t).alias(f"announced_{i}") for i, t in enumerate(thresholds)])
    rows = counted.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col("watched").alias("watched_reports"), F.col(f"announced_{i}").alias("announced_reports"))
        for i, t in enumerate(thresholds)])))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.join(sent, "threshold", "left").select(
        "threshold", number("alerts"), number("confirmed_alerts"), F.try_divide("confirmed_alerts", "alerts").alias("precision"),
        "watched_reports", "announced_reports", F.try_divide("announced_reports", "watched_reports").alias("recall"))
