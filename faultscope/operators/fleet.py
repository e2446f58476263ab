"""Fleet risk report: per-device summaries of a scoring run, roster status, tiers and alerts.

Every function takes *scored* readings: rows with ``f_device``, ``f_time``,
``reading_id``, ``fault_probability``, ``is_fault_predicted`` and
``risk_level``. Summaries are partial aggregations keyed by device, so a hot
device is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.records import prediction_record
from faultscope.functions.scoring import count_where
from faultscope.schema import RISK_BANDS, TIERS
from faultscope.sources.readings import has_infinite_sensor

def device_summary(scored: DataFrame, key: str = "f_device", by: list[str] = ()) -> DataFrame:
    """Per device: readings, predicted faults, mean and peak probability, high and extreme counts, status.

    ``high_risk_count`` counts the high band only (0.6, 0.8]; extreme is
    separate. A device with a non-finite sensor in its slice cannot be
    scored: it is ``failed`` and keeps only its reading count. If the scored
    rows carry no sensors, every device is ``ok``. ``by`` adds grouping
    columns in front (for example the monitor tick).
    """
    has_sensors = all(c in scored.columns for c in ("f_amp", "f_vol", "f_temp", "f_rate"))
    bad = has_infinite_sensor() if has_sensors else F.lit(False)
    agg = scored.groupBy(*by, F.col(key).alias("device_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("is_fault_predicted").cast("long").alias("faults"),
        F.avg("fault_probability").alias("avg_p"),
        F.max("fault_probability").alias("max_p"),
        count_where(F.col("risk_level") == "high").alias("high"),
        count_where(F.col("risk_level") == "extreme").alias("extreme"),
        F.max(bad.cast("int")).alias("bad"),
    )
    ok = F.col("bad") == 0
    return agg.select(
        *by,
        "device_id",
        F.col("n").alias("total_records"),
        F.when(ok, F.col("faults")).otherwise(F.lit(0)).cast("long").alias("fault_predictions"),
        F.when(ok, F.col("avg_p")).otherwise(F.lit(0.0)).alias("avg_fault_probability"),
        F.when(ok, F.col("max_p")).otherwise(F.lit(0.0)).alias("max_fault_probability"),
        F.when(ok, F.col("high")).otherwise(F.lit(0)).cast("long").alias("high_risk_count"),
        F.when(ok, F.col("extreme")).otherwise(F.lit(0)).cast("long").alias("extreme_risk_count"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
    )


def roster_status(roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Every roster device gets a row: its summary, or ``no_data`` with zeros when it had no readings."""
    ids = roster.select(F.col(roster.columns[0]).alias("device_id")).distinct()
    joined = ids.join(summary, "device_id", "left")
    zero_long = F.lit(0).cast("long")
    missing = F.col("status").isNull()
    return joined.select(
        "device_id",
        F.coalesce("total_records", zero_long).alias("total_records"),
        F.coalesce("fault_predictions", zero_long).alias("fault_predictions"),
        F.coalesce("avg_fault_probability", F.lit(0.0)).alias("avg_fault_probability"),
        F.coalesce("max_fault_probability", F.lit(0.0)).alias("max_fault_probability"),
        F.coalesce("high_risk_count", zero_long).alias("high_risk_count"),
        F.coalesce("extreme_risk_count", zero_long).alias("extreme_risk_count"),
        F.when(missing, F.lit("no_data")).otherwise(F.col("status")).alias("status"),
    )


def devices_by_peak_risk(summary: DataFrame) -> DataFrame:
    """Summary sorted by peak probability, highest first (ties by device)."""
    return summary.orderBy(F.col("max_fault_probability").desc(), F.col("device_id"))


def device_risk_tier(status: DataFrame, high: float = 0.8, medium: float = 0.5) -> DataFrame:
    """Tier by peak probability: high (>= 0.8), medium (>= 0.5) or low; other statuses keep their name."""
    ok = F.col("status") == "ok"
    p = F.col("max_fault_probability")
    tier = (
        F.when(ok & (p >= F.lit(high)), F.lit("high"))
        .when(ok & (p >= F.lit(medium)), F.lit("medium"))
        .when(ok, F.lit("low"))
        .otherwise(F.col("status"))
    )
    return status.select("device_id", "status", "max_fault_probability", tier.alias("tier"))


def fleet_status_counts(status: DataFrame) -> DataFrame:
    """One row: devices in total and by status."""
    return status.agg(
        F.count(F.lit(1)).cast("long").alias("total_devices"),
        count_where(F.col("status") == "ok").alias("ok_devices"),
        count_where(F.col("status") == "no_data").alias("no_data_devices"),
        count_where(F.col("status") == "failed").alias("failed_devices"),
    )


def fleet_tier_counts(tiers: DataFrame) -> DataFrame:
    """Exactly five rows, one per tier in report order, zero when empty."""
    counts = tiers.agg(*[count_where(F.col("tier") == t).alias(t) for t in TIERS])
    pairs = F.array(
        *[F.struct(F.lit(t).alias("tier"), F.lit(i).alias("tier_order"), F.col(t).alias("devices"))
          for i, t in enumerate(TIERS, start=1)]
    )
    return counts.select(F.inline(pairs))


def alert_candidates(status: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Scored devices whose peak probability reaches the alert threshold, with the alert's measures."""
    return status.filter((F.col("status") == "ok") & (F.col("max_fault_probability") >= F.lit(threshold))).select(
        "device_id",
        F.col("max_fault_probability").alias("fault_probability"),
        "avg_fault_probability",
        "extreme_risk_count",
    )


def prediction_summary(scored: DataFrame) -> DataFrame:
    """One row: readings scored, faults predicted, predicted fault rate (NULL when nothing was scored)."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("rows_scored"),
        F.coalesce(F.sum("is_fault_predicted"), F.lit(0)).cast("long").alias("faults_predicted"),
    ).withColumn(
        "fault_rate",
        F.when(F.col("rows_scored") > 0, F.col("faults_predicted") / F.col("rows_scored")),
    )


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Exactly four rows, readings per risk band in band order, zero for an empty band."""
    counts = scored.agg(*[count_where(F.col("risk_level") == b).alias(b) for b in RISK_BANDS])
    pairs = F.array(
        *[F.struct(F.lit(b).alias("risk_level"), F.lit(i).alias("band_order"), F.col(b).alias("row_count"))
          for i, b in enumerate(RISK_BANDS, start=1)]
    )
    return counts.select(F.inline(pairs))


def latest_prediction(scored: DataFrame) -> DataFrame:
    """Each device's newest scored reading (latest time, ties to the larger reading_id).

    ``max_by`` over a (time, id) key is a partial aggregation: a hot device is
    reduced map-side instead of sorted in one task.
    """
    latest = scored.groupBy(F.col("f_device").alias("device_id")).agg(
        F.max_by(
            F.struct("reading_id", "f_time", "fault_probability", "is_fault_predicted", "risk_level"),
            F.struct("f_time", "reading_id"),
        ).alias("r")
    )
    return latest.select(
        "device_id",
        F.col("r.reading_id").alias("reading_id"),
        F.col("r.f_time").alias("ts"),
        F.col("r.fault_probability").alias("fault_probability"),
        F.col("r.is_fault_predicted").cast("int").alias("is_fault_predicted"),
        F.col("r.risk_level").alias("risk_level"),
    )


def prediction_json(latest: DataFrame, alert_threshold: float = 0.8) -> DataFrame:
    """Each device's latest prediction as a JSON record, with an alert flag."""
    return latest.select(
        "device_id",
        prediction_record().alias("record"),
        (F.col("fault_probability") >= F.lit(alert_threshold)).alias("alert"),
    )
