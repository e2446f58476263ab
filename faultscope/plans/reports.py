"""Report jobs over scored readings: fleet report, history analysis, trends and distributions.

Each job scores its window with a column scorer -- by default the model-free
temperature score, so reports are reproducible without a trained model -- and
rolls the scores up. Pass ``scorer`` to use another column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import distributions, fleet, history, roster_audit
from faultscope.operators.model import FaultModel
from faultscope.operators.selection import filter_devices
from faultscope.plans.common import AS_OF, CORE_COLUMNS, all_rosters, scored_slice, txt_roster, valid_slice
from faultscope.plans.monitoring import score_window
from faultscope.plans.training import SLICE_COLUMNS
from faultscope.functions.scoring import temperature_score, with_score
from faultscope.session import cut_lineage, run_folder
from faultscope.sources.readings import has_infinite_sensor
from faultscope.sources.sinks import export_csv
from faultscope.sources.tables import read_readings

DAY = 1.0
MONTH = 30.0


# -- one scoring run -------------------------------------------------------

def prediction_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = DAY,
                       scorer: Column | None = None) -> DataFrame:
    """Readings scored, faults predicted and predicted fault rate of the last day."""
    return fleet.prediction_summary(scored_slice(spark, data_dir, days, as_of, scorer))


def risk_distribution(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH,
                      scorer: Column | None = None) -> DataFrame:
    """Readings per risk band over thirty days, all four bands present."""
    return fleet.risk_distribution(scored_slice(spark, data_dir, days, as_of, scorer))


def latest_prediction(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = DAY,
                      scorer: Column | None = None) -> DataFrame:
    """Each device's newest scored reading of the last day."""
    return fleet.latest_prediction(scored_slice(spark, data_dir, days, as_of, scorer))


def prediction_json(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = DAY,
                    alert_threshold: float = 0.8, scorer: Column | None = None) -> DataFrame:
    """Each device's latest prediction as a JSON record with an alert flag."""
    latest = fleet.latest_prediction(scored_slice(spark, data_dir, days, as_of, scorer))
    return fleet.prediction_json(latest, alert_threshold)


# -- fleet report over a roster ---------------------------------------------

def roster_status(spark: SparkSession, data_dir: str, as_of=AS_OF, hours: float = 24,
                  scorer: Column | None = None, roster: DataFrame | None = None) -> DataFrame:
    """Device summaries of the last ``hours`` for every roster device (all rosters by default).

    Devices without readings are ``no_data``; devices with a non-finite
    sensor in the window are ``failed`` with their reading count kept.
    """
    roster = all_rosters(spark, data_dir) if roster is None else roster
    scored = scored_slice(spark, data_dir, hours / 24.0, as_of, scorer)
    summary = fleet.device_summary(scored.join(roster.select(F.col(roster.columns[0]).alias("f_device")).distinct(),
                                               "f_device", "left_semi"))
    return fleet.roster_status(roster, summary)


def audit_roster(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each roster device against the whole reading history: quiet, rejected, or spelt differently by its readings."""
    return roster_audit.audit_roster(roster_status(spark, data_dir, as_of), read_readings(spark, data_dir).select(*CORE_COLUMNS), as_of)


def device_risk_tier(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Tier each roster device by its peak probability of the last day."""
    return fleet.device_risk_tier(roster_status(spark, data_dir, as_of))


def fleet_status_counts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Roster devices in total and by status."""
    return fleet.fleet_status_counts(roster_status(spark, data_dir, as_of))


def fleet_tier_counts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Roster devices per tier, five rows in report order."""
    return fleet.fleet_tier_counts(fleet.device_risk_tier(roster_status(spark, data_dir, as_of)))


def alert_candidates(spark: SparkSession, data_dir: str, as_of=AS_OF, threshold: float = 0.8) -> DataFrame:
    """Roster devices whose peak probability of the last day reaches the alert threshold."""
    return fleet.alert_candidates(roster_status(spark, data_dir, as_of), threshold)


# -- history analysis --------------------------------------------------------

def device_history(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH,
                   scorer: Column | None = None) -> DataFrame:
    """Per-device history of the last thirty days: counts, time range, rates and band counts."""
    return history.device_history(scored_slice(spark, data_dir, days, as_of, scorer))


def chronic_risk_devices(spark: SparkSession, data_dir: str, as_of=AS_OF, threshold: float = 0.5) -> DataFrame:
    """Devices whose thirty-day mean probability is strictly above one half."""
    return history.chronic_risk_devices(device_history(spark, data_dir, as_of), threshold)


def device_ranking(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Devices ranked by thirty-day mean probability."""
    return history.device_ranking(device_history(spark, data_dir, as_of))


def fleet_overview(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Unweighted fleet means and the riskiest and safest device over thirty days."""
    return history.fleet_overview(device_history(spark, data_dir, as_of))


def daily_fault_rate(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Per device and day: readings and share predicted as faults."""
    return history.daily_fault_rate(scored_slice(spark, data_dir, days, as_of))


def daily_risk_pivot(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Per device and day: readings per risk band as columns."""
    return history.daily_risk_pivot(scored_slice(spark, data_dir, days, as_of))


def top_device_daily_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 5,
                           days: float = MONTH) -> DataFrame:
    """Daily mean probability of the five devices with the highest thirty-day mean."""
    return history.top_device_daily_trend(scored_slice(spark, data_dir, days, as_of), k)


def daily_fleet_risk_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Fleet-wide daily readings, devices, mean probability, band counts and extreme devices."""
    return history.daily_fleet_risk_trend(scored_slice(spark, data_dir, days, as_of))


def top_fault_rate_devices(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 10,
                           days: float = DAY) -> DataFrame:
    """The ten devices with the highest predicted fault rate of the last day."""
    return history.top_fault_rate_devices(scored_slice(spark, data_dir, days, as_of), k)


def probability_timeline(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Each device's probabilities in time order, each on its own reading, against the 0.5 line."""
    return history.probability_timeline(scored_slice(spark, data_dir, days, as_of))


def combine_predictions(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Thirty-day scored readings of the devices in the plain-text rosters, tagged by device."""
    return history.combine_predictions(scored_slice(spark, data_dir, days, as_of), txt_roster(spark, data_dir))


# -- distributions -----------------------------------------------------------

def probability_histogram(spark: SparkSession, data_dir: str, as_of=AS_OF, bins: int = 50,
                          days: float = MONTH) -> DataFrame:
    """Counts of thirty-day scored readings in 50 equal bins over the observed range."""
    return distributions.probability_histogram(scored_slice(spark, data_dir, days, as_of), bins)


def sensor_histograms(spark: SparkSession, data_dir: str, as_of=AS_OF, bins: int = 50,
                      days: float = MONTH) -> DataFrame:
    """Per device and sensor, 50-bin histograms over each device's own range (thirty days)."""
    rows = valid_slice(spark, data_dir, CORE_COLUMNS, days=days, as_of=as_of)
    bad = rows.groupBy("f_device").agg(F.max(has_infinite_sensor().cast("int")).alias("bad")).filter("bad = 1")
    rows = rows.join(bad.select("f_device"), "f_device", "left_anti")
    return distributions.sensor_histograms(rows, bins)


def probability_box_stats(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH) -> DataFrame:
    """Per-device exact quartiles, whiskers and outliers of thirty-day probabilities."""
    return distributions.probability_box_stats(scored_slice(spark, data_dir, days, as_of))


def probability_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device approximate box statistics over each device's whole history."""
    rows = with_score(valid_slice(spark, data_dir, CORE_COLUMNS), temperature_score())
    return distributions.probability_box_stats_approx(rows)


def history_report(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = MONTH,
                   out_dir: str | None = None, devices=None, model_dir: str | None = None) -> DataFrame:
    """Thirty-day device comparison: history, rank and chronic flag per device, exported as CSV.

    ``devices`` (one ID, a list or a one-column DataFrame) compares these devices
    only. With ``model_dir``, the fault model saved there scores the readings,
    otherwise the temperature score does.

    Writes ``comparison`` (one row per device, the band counts as JSON text)
    and ``overview`` (the fleet row) with headers below ``out_dir`` (a new run
    folder by default), and returns the comparison table.
    """
    if model_dir:
        rows = filter_devices(valid_slice(spark, data_dir, SLICE_COLUMNS, days=days, as_of=as_of), devices)
        scored = score_window(rows, FaultModel.load(model_dir))
    else:
        scored = filter_devices(scored_slice(spark, data_dir, days, as_of), devices)
    hist = cut_lineage(history.device_history(scored))
    ranks = history.device_ranking(hist).select("device_id", "rank")
    comparison = hist.join(ranks, "device_id").withColumn(
        "chronic", F.col("avg_fault_probability") > F.lit(0.5)
    ).orderBy("rank")
    out_dir = out_dir or run_folder(spark, "history-report")
    export_csv(comparison, f"{out_dir}/comparison")
    export_csv(history.fleet_overview(hist), f"{out_dir}/overview")
    return comparison
