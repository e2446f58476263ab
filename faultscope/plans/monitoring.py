"""Model scoring, real-time risk, monitoring passes and the alert history jobs.

Scoring jobs use the fault model trained by :func:`faultscope.plans.training.trained_model`
(trained once per process for the same inputs) unless given a saved one. Features are computed on the
scored window only, as the model was trained on its own window.
"""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.records import prediction_label, prediction_record
from faultscope.functions.scoring import as_datetime, ts_literal
from faultscope.operators import alerts as al
from faultscope.operators import features as feat
from faultscope.operators import fleet, model, outcomes, selection
from faultscope.plans.common import AS_OF, all_rosters, valid_slice
from faultscope.plans.training import SLICE_COLUMNS, trained_model
from faultscope.schema import SENSORS
from faultscope.session import cut_lineage, path_exists, run_folder, shuffles_freed, stored
from faultscope.sources import sinks
from faultscope.sources.readings import has_infinite_sensor
from faultscope.sources.tables import read_alert_state, read_monitor_log


def score_window(slice_df: DataFrame, fm: model.FaultModel, threshold: float = 0.5) -> DataFrame:
    """Score a window of valid readings: features on the window, then the model.

    Devices with an infinite sensor cannot be scored and are absent here;
    :func:`window_summary` reports them as ``failed``.
    """
    feats = feat.engineer_features(slice_df)
    vec = feats.select("reading_id", "f_device", "f_time", *SENSORS, feat.feature_vector(feats))
    return model.score(vec, fm, threshold).drop("features")


def window_summary(slice_df: DataFrame, fm: model.FaultModel) -> DataFrame:
    """Device summaries of a window: scored devices ``ok``, devices with a non-finite sensor ``failed``."""
    scored = fleet.device_summary(score_window(slice_df, fm))
    failed = (
        slice_df.groupBy(F.col("f_device").alias("device_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("total_records"), F.max(has_infinite_sensor().cast("int")).alias("bad"))
        .filter(F.col("bad") == 1)
        .select(
            "device_id", "total_records", F.lit(0).cast("long").alias("fault_predictions"),
            F.lit(0.0).alias("avg_fault_probability"), F.lit(0.0).alias("max_fault_probability"),
            F.lit(0).cast("long").alias("high_risk_count"), F.lit(0).cast("long").alias("extreme_risk_count"),
            F.lit("failed").alias("status"),
        )
    )
    return scored.unionByName(failed)


def _model(spark, data_dir, as_of, model_dir=None):
    """The model saved in ``model_dir``; without one, the model trained on the data."""
    return model.FaultModel.load(model_dir) if model_dir else trained_model(spark, data_dir, as_of)["model"]


def score_readings(spark: SparkSession, data_dir: str, as_of=AS_OF, hours: float = 24,
                   model_dir: str | None = None) -> DataFrame:
    """Model scores of the valid readings of the last day, each on its own reading."""
    slice_df = valid_slice(spark, data_dir, SLICE_COLUMNS, days=hours / 24.0, as_of=as_of)
    return score_window(slice_df, _model(spark, data_dir, as_of, model_dir)).select(
        "reading_id", "f_device", "f_time", "fault_probability", "predicted_class", "is_fault_predicted", "risk_level"
    )


def fleet_risk_report(spark: SparkSession, data_dir: str, as_of=AS_OF, hours: float = 24,
                      roster=None, model_dir: str | None = None, row_limit: int | None = None,
                      max_devices: int | None = None) -> DataFrame:
    """Model-scored fleet report of the roster devices over the last day, tiered, riskiest first.

    ``roster``: None for every device of the roster lists, ``"active"`` for
    the devices seen in the last day (``row_limit`` and ``max_devices`` limit
    them as in :func:`faultscope.operators.selection.active_devices`), a list of IDs, or a one-column DataFrame of IDs.
    """
    slice_df = valid_slice(spark, data_dir, SLICE_COLUMNS, days=hours / 24.0, as_of=as_of)
    if roster is None:
        roster = all_rosters(spark, data_dir)
    elif isinstance(roster, str) and roster == "active":
        roster = selection.active_devices(slice_df, as_of, hours / 24.0, row_limit, max_devices).select("device_id")
    elif isinstance(roster, (list, tuple, set)):
        roster = spark.createDataFrame([(d,) for d in roster], "device_id string")
    else:
        roster = roster.select(F.col(roster.columns[0]).alias("device_id"))
    slice_df = slice_df.join(roster.select(F.col("device_id").alias("f_device")), "f_device", "left_semi")
    status = fleet.roster_status(roster, window_summary(slice_df, _model(spark, data_dir, as_of, model_dir)))
    tiers = fleet.device_risk_tier(status).select("device_id", "tier")
    return fleet.devices_by_peak_risk(status.join(tiers, "device_id"))


def latest_device_risk(spark: SparkSession, data_dir: str, as_of=AS_OF, minutes: float = 10,
                       alert_threshold: float = 0.8, devices=None, model_dir: str | None = None) -> DataFrame:
    """Current risk of each device (or of ``devices`` only): its newest model-scored reading of the last ten minutes."""
    slice_df = valid_slice(spark, data_dir, SLICE_COLUMNS, days=minutes / 1440.0, as_of=as_of)
    slice_df = selection.filter_devices(slice_df, devices)
    latest = fleet.latest_prediction(score_window(slice_df, _model(spark, data_dir, as_of, model_dir)))
    return latest.select(
        "device_id", "ts", "fault_probability", "risk_level", "is_fault_predicted",
        prediction_label().alias("prediction"),
        (F.col("fault_probability") >= F.lit(alert_threshold)).alias("alert"),
        prediction_record().alias("record"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str, as_of=AS_OF, hours: float = 24,
                    folder: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Save the trained model to a new folder, load it back and score the last day with both."""
    fm = _model(spark, data_dir, as_of, model_dir)
    folder = folder or run_folder(spark, "model-roundtrip")
    fm.save(folder)
    loaded = model.FaultModel.load(folder)
    slice_df = valid_slice(spark, data_dir, SLICE_COLUMNS, days=hours / 24.0, as_of=as_of)
    feats = feat.engineer_features(slice_df)
    vec = feats.select("reading_id", feat.feature_vector(feats))
    saved = fm.probability(vec).withColumnRenamed("fault_probability", "p_saved")
    both = loaded.probability(saved).withColumnRenamed("fault_probability", "p_loaded")
    return both.select("reading_id", "p_saved", "p_loaded")


# -- monitoring -------------------------------------------------------------------

def monitor_pass(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    lookback_hours: float = 1.0,
    threshold: float = 0.8,
    cooldown_seconds: int = 3600,
    escalation: float = 1.2,
    out_dir: str | None = None,
    state: DataFrame | None = None,
    devices=None,
    model_dir: str | None = None,
) -> DataFrame:
    """One monitoring pass at tick ``as_of`` over ``[tick - lookback, tick)``; returns the emitted alerts.

    Writes, below ``out_dir`` (a new run folder by default): the full device
    summary to ``monitor_log`` partitioned by tick (dynamic overwrite, so a
    replayed tick replaces its earlier write), one line per new alert in
    ``alert_log``, and the upserted alert state in a folder of this tick below
    ``alert_state``. Unless ``state`` is given, the pass continues from the newest
    earlier tick's state in ``out_dir``, and at first from the saved table. ``devices``
    limits the pass to these devices.
    """
    tick = as_datetime(as_of)
    out_dir = out_dir or run_folder(spark, "monitor")
    start = tick - timedelta(hours=lookback_hours)
    slice_df = valid_slice(spark, data_dir, SLICE_COLUMNS, start=start, end=tick).filter(
        F.col("f_time") < ts_literal(tick)
    )
    slice_df = selection.filter_devices(slice_df, devices)
    summary = window_summary(slice_df, _model(spark, data_dir, as_of, model_dir)).withColumn("tick_time", ts_literal(tick))
    summary = cut_lineage(summary)
    sinks.write_monitor_log(summary, os.path.join(out_dir, "monitor_log"))
    candidates = fleet.alert_candidates(summary, threshold).withColumn("tick_time", ts_literal(tick))
    name, states = tick.strftime("%Y%m%d%H%M%S"), os.path.join(out_dir, "alert_state")
    if state is None and path_exists(spark, states):
        earlier = spark.read.parquet(states).filter(F.col("tick").cast("string") < name)
        newest = earlier.agg(F.max("tick")).first()[0]
        state = None if newest is None else earlier.filter(F.col("tick") == newest).drop("tick")
    saved_state = read_alert_state(spark, data_dir) if state is None else state
    emitted = cut_lineage(al.emit_against_state(candidates, saved_state, cooldown_seconds, escalation))
    sinks.write_alert_lines(al.alert_log_lines(emitted), os.path.join(out_dir, "alert_log"))
    new_state = al.update_alert_state(saved_state, emitted)
    new_state.write.mode("overwrite").parquet(os.path.join(states, f"tick={name}"))
    return emitted


def consolidate_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor log with copies removed and only the latest write per (tick, device)."""
    return al.consolidate_monitor_log(read_monitor_log(spark, data_dir))


def suppress_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.8, cooldown_seconds: int = 3600,
                    escalation: float = 1.2) -> DataFrame:
    """Replay alert suppression over the monitor history: the alerts that would have been emitted."""
    log = consolidate_monitor_log(spark, data_dir)
    cands = al.alert_candidates_of_log(log, threshold).withColumnRenamed("max_fault_probability", "fault_probability")
    return al.suppress_alerts(cands, cooldown_seconds, escalation)


def update_alert_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The saved alert state upserted with each device's newest replayed alert, written to a new folder."""
    state = al.update_alert_state(read_alert_state(spark, data_dir), suppress_alerts(spark, data_dir))
    out_dir = out_dir or run_folder(spark, "alert-state")
    state.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def append_alert_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Alert-log lines of the replayed alerts, added as text to the alert-log folder.

    Lines of ticks already in the folder are replaced, other lines are kept,
    so replaying the history twice logs each alert once.
    """
    lines = cut_lineage(al.alert_log_lines(suppress_alerts(spark, data_dir)))
    log_dir = log_dir or run_folder(spark, "alert-log")
    sinks.write_alert_lines(lines, log_dir)
    return lines


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the monitor history: rows, candidates, alerts emitted, devices alerted, failed, no-data."""
    return al.daily_alert_counts(consolidate_monitor_log(spark, data_dir), suppress_alerts(spark, data_dir))


def stream_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert stream over the landed monitor-log files and return the alerts it emitted.

    The source is every ``monitor_log*.parquet`` file of ``data_dir``, read as
    a file stream; state and outputs live below ``out_dir`` (a new run folder
    by default), so calling again with the same ``out_dir`` resumes.
    """
    from faultscope.streaming import alerts as stream

    out_dir = out_dir or run_folder(spark, "alert-stream")
    stream.run_alert_stream(spark, os.path.join(data_dir, "monitor_log*.parquet"), out_dir,
                            max_files_per_trigger=max_files_per_trigger)
    return stream.read_alerts(spark, out_dir)


def tick_summaries(windows: DataFrame, fm: model.FaultModel) -> DataFrame:
    """Device summaries per (tick, device) of readings already assigned to ticks.

    Features restart in every window (they are keyed by tick and device), as
    a monitoring pass computes them on its own window. Devices with a
    non-finite sensor in a window are ``failed`` for that tick.
    """
    # Several steps read the windows; stored, they are computed and freed of copies once.
    windows = stored(windows).withColumn("__wkey", F.struct("tick_time", "f_device"))
    feats = feat.engineer_features(windows, key="__wkey")
    vec = feats.select("reading_id", "f_device", "f_time", "__wkey", feat.feature_vector(feats))
    scored = model.score(vec, fm).withColumn("tick_time", F.col("__wkey.tick_time"))
    ok = fleet.device_summary(scored, by=["tick_time"])
    failed = (
        windows.groupBy("tick_time", F.col("f_device").alias("device_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("total_records"), F.max(has_infinite_sensor().cast("int")).alias("bad"))
        .filter(F.col("bad") == 1)
        .select(
            "tick_time", "device_id", "total_records", F.lit(0).cast("long").alias("fault_predictions"),
            F.lit(0.0).alias("avg_fault_probability"), F.lit(0.0).alias("max_fault_probability"),
            F.lit(0).cast("long").alias("high_risk_count"), F.lit(0).cast("long").alias("extreme_risk_count"),
            F.lit("failed").alias("status"),
        )
    )
    return ok.unionByName(failed)


def monitor_windows(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    lookback_hours: float = 24.0,
    interval_hours: float = 24.0,
    model_dir: str | None = None,
) -> DataFrame:
    """Device summaries of every monitor tick over the whole history, in one batch job.

    Ticks lie on a grid of ``interval_hours``; tick T covers ``[T - lookback, T)``.
    With lookback equal to the interval the windows tumble; a longer lookback
    makes them slide, and each reading then belongs to several windows.
    Scored with the trained fault model.
    """
    rows = valid_slice(spark, data_dir, SLICE_COLUMNS, until=as_of)
    windows = selection.assign_ticks(rows, lookback_hours, interval_hours)
    return tick_summaries(windows, _model(spark, data_dir, as_of, model_dir))


def alert_outcomes(spark: SparkSession, data_dir: str, hours: int = 24, out_dir: str | None = None) -> DataFrame:
    """Past alerts beside what the machines then reported: faults within a day of each alert, and the lead time.

    Alerts are those of :func:`suppress_alerts`. The totals (alerts, confirmed alerts and their share) are exported as
    CSV to ``totals`` below ``out_dir``, a new run folder by default.
    """
    reports = valid_slice(spark, data_dir, ["reading_id", "f_device", "f_time", "f_err_code", "f_alarm"])
    found = cut_lineage(outcomes.alert_outcomes(suppress_alerts(spark, data_dir), reports.filter(outcomes.is_fault_report()), hours))
    sinks.export_csv(outcomes.outcome_totals(found), os.path.join(out_dir or run_folder(spark, "alert-outcomes"), "totals"))
    return found


# Alert thresholds that are worth comparing: 0.5 to 0.95.
ALERT_THRESHOLDS = [k / 20 for k in range(10, 20)]


def tune_alert_threshold(spark: SparkSession, data_dir: str, thresholds: list[float] = ALERT_THRESHOLDS, hours: int = 24,
                         cooldown_seconds: int = 3600, escalation: float = 1.2) -> DataFrame:
    """Replay alerting over the monitor history at each threshold, to choose one.

    One row per threshold: alerts sent, alerts that a fault report of the device followed within ``hours``, fault
    reports that followed any watched tick, and those that an alert announced. All thresholds are replayed in one job.
    """
    log = consolidate_monitor_log(spark, data_dir).filter(F.col("status") == "ok")
    reached = al.alert_candidates_of_log(log, min(thresholds)).withColumn("threshold", F.explode(F.lit(thresholds))).filter(
        F.col("max_fault_probability") >= F.col("threshold"))
    alerts = cut_lineage(al.suppress_alerts(reached.withColumnRenamed("max_fault_probability", "fault_probability"),
                                            cooldown_seconds, escalation, by=["threshold"]))
    reports = valid_slice(spark, data_dir, ["reading_id", "f_device", "f_time", "f_err_code", "f_alarm"]).filter(outcomes.is_fault_report())
    return outcomes.threshold_outcomes(alerts, log, reports, thresholds, hours)


# Outputs of a catch-up run, each in a folder of its own.
CATCH_UP_OUTPUTS = ("monitor_log", "alerts", "alert_log", "alert_state")


def catch_up_runs(spark: SparkSession, out_dir: str) -> list:
    """The completed catch-up runs below ``out_dir`` (number, run, as_of), oldest first; there is one for each call."""
    commits = os.path.join(out_dir, "commits")
    return spark.read.parquet(commits).orderBy("number").collect() if path_exists(spark, commits) else []


def catch_up_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """One of ``CATCH_UP_OUTPUTS`` over all completed runs (the state: of the newest); None before the first one."""
    runs = [os.path.join(out_dir, "runs", r["run"], name) for r in catch_up_runs(spark, out_dir)]
    if not runs:
        return None
    return spark.read.text(runs) if name == "alert_log" else spark.read.parquet(*(runs[-1:] if name == "alert_state" else runs))


def catch_up_monitoring(spark: SparkSession, data_dir: str, as_of=AS_OF, lookback_hours: float = 1.0, threshold: float = 0.8,
                        cooldown_seconds: int = 3600, escalation: float = 1.2, out_dir: str | None = None,
                        state: DataFrame | None = None, model_dir: str | None = None) -> DataFrame:
    """Run every hourly monitoring pass up to ``as_of`` that the alert state does not cover; returns the new alerts.

    All passes run in one job: the roster devices' readings are summarised per tick and device, and each device's
    candidates are folded in tick order from its saved state on. The first run starts from the saved table or from
    ``state``; later runs with the same ``out_dir`` continue from the run before and read only newer readings.

    A run writes its device summaries, alerts, alert-log lines and the new state to a folder of its own, and then
    commits all of them with one row in ``commits``. A run that stopped before that does not count: the next one
    starts from the same state, so no alert is lost or logged twice. Runs must not overlap.
    """
    out_dir = out_dir or run_folder(spark, "catch-up")
    earlier = catch_up_runs(spark, out_dir)
    saved = catch_up_output(spark, out_dir, "alert_state") if earlier else read_alert_state(spark, data_dir) if state is None else state
    tick = as_datetime(as_of)
    if earlier:
        rows = valid_slice(spark, data_dir, SLICE_COLUMNS, start=earlier[-1]["as_of"] - timedelta(hours=lookback_hours), end=tick)
    else:
        rows = valid_slice(spark, data_dir, SLICE_COLUMNS, until=tick)
    listed = all_rosters(spark, data_dir).select(F.col("device_id").alias("f_device"))
    windows = selection.assign_ticks(rows.join(listed, "f_device", "left_semi"), lookback_hours, 1.0)
    windows = windows.filter(F.col("tick_time") <= ts_literal(tick))
    if earlier:
        windows = windows.filter(F.col("tick_time") > ts_literal(earlier[-1]["as_of"]))
    alerted = saved.select(F.col("device_id").alias("f_device"), "last_alert_time")
    windows = windows.join(alerted, "f_device", "left").filter(
        F.col("last_alert_time").isNull() | (F.col("tick_time") > F.col("last_alert_time"))).drop("last_alert_time")

    run = f"{tick:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    log, alerts, lines, states = (os.path.join(out_dir, "runs", run, name) for name in CATCH_UP_OUTPUTS)
    summaries = tick_summaries(windows, _model(spark, data_dir, as_of, model_dir))
    with shuffles_freed(spark):
        summaries.write.parquet(log)
        candidates = al.alert_candidates_of_log(spark.read.parquet(log), threshold).withColumnRenamed(
            "max_fault_probability", "fault_probability")
        al.suppress_alerts(candidates, cooldown_seconds, escalation, state=saved).write.parquet(alerts)
    emitted = spark.read.parquet(alerts)
    sinks.append_lines(al.alert_log_lines(emitted), lines)
    al.update_alert_state(saved, emitted).write.parquet(states)
    commit = spark.createDataFrame([(len(earlier) + 1, run, tick)], "number int, run string, as_of timestamp_ntz")
    commit.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "commits"))
    return emitted


def stream_monitor(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None,
                   lookback_hours: float = 24.0, interval_hours: float = 24.0, lateness_hours: float = 24.0,
                   max_files_per_trigger: int | None = None, model_dir: str | None = None) -> DataFrame:
    """Run the monitor stream over the landed reading files and return the tick summaries it wrote.

    The source is every ``readings*.parquet`` file of ``data_dir`` read as a
    file stream; the fault model is the trained one, saved to a folder the
    stream reloads on every run. Ticks are summarised once event time has
    passed them by ``lateness_hours``.
    """
    from faultscope.streaming import monitor as stream

    out_dir = out_dir or run_folder(spark, "monitor-stream")
    model_dir = model_dir or trained_model(spark, data_dir, as_of)["model_dir"]
    stream.run_monitor_stream(spark, os.path.join(data_dir, "readings*.parquet"), out_dir, model_dir,
                              lookback_hours, interval_hours, lateness_hours, max_files_per_trigger)
    return stream.read_monitor_log(spark, out_dir)
