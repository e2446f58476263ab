"""Training, scoring, reports and monitoring passes end to end, with a small model."""

import bisect
import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from faultscope.plans import monitoring, reports, training
from faultscope.plans.common import AS_OF, valid_slice
from faultscope.session import SHUFFLE_CLEANUP, ensure_checkpoint_dir, folder_names
from faultscope.sources.tables import read_alert_state


@pytest.fixture(scope="module")
def trained(spark, sf):
    folder = os.path.join(tempfile.mkdtemp(prefix="jobs-"), "model")
    return training.train_model(spark, sf, params={"maxIter": 3, "maxDepth": 3}, folds=2, model_dir=folder)


@pytest.fixture
def no_training(monkeypatch):
    """Jobs that are given a saved model must not train one."""
    def refuse(*args, **kwargs):
        raise AssertionError("trained a model")
    monkeypatch.setattr(monitoring, "trained_model", refuse)


def test_training_leaves_no_tables_of_features(spark, sf):
    """Of what training stores, only the slice of readings stays, which features are computed from."""
    runs = os.path.join(ensure_checkpoint_dir(spark), "runs")
    before = set(folder_names(spark, runs))
    training.train_model(spark, sf, params={"maxIter": 1, "maxDepth": 2}, folds=2)
    left = [name for name in folder_names(spark, runs) if name not in before and name.startswith("stored")]
    assert not [name for name in left if "features" in spark.read.parquet(os.path.join(runs, name)).columns]


def test_oversampling_ends_before_the_fits(spark, sf, monkeypatch):
    begun = []
    for name in ("_oversampled", "cross_validate"):
        step = getattr(training, name)
        monkeypatch.setattr(training, name, lambda *args, step=step, name=name: begun.append(name) or step(*args))
    training.train_model(spark, sf, params={"maxIter": 1, "maxDepth": 2}, folds=2)
    assert begun == ["_oversampled", "cross_validate"]


def test_labelled_features_read_the_readings_once(spark, sf):
    """Features come from the stored slice, not from the table again."""
    assert not [f for f in training.labelled_features_frame(spark, sf).inputFiles() if "readings.parquet" in f]


def test_synthetic_faults_are_drawn_once(spark):
    """A fit reads its rows more than once; it finds the synthetic ones stored, with no search for neighbours left to do."""
    rows = [(i, [float(i), float(i % 7)], int(i % 4 == 0)) for i in range(40)]
    train = training._oversampled(spark.createDataFrame(rows, "reading_id long, features array<double>, is_fault int"), seed=1)
    assert {r["is_fault"]: r["count"] for r in train.groupBy("is_fault").count().collect()} == {0: 30, 1: 30}
    assert "InArrow" not in train._jdf.queryExecution().toString()


def test_tick_summaries_read_the_readings_once(spark, sf, trained):
    summaries = monitoring.monitor_windows(spark, sf, model_dir=trained["model_dir"])
    assert not [f for f in summaries.inputFiles() if "readings.parquet" in f]


def test_scores_and_latest_risk(spark, sf, trained, no_training):
    scored = monitoring.score_readings(spark, sf, model_dir=trained["model_dir"]).toPandas()
    day = valid_slice(spark, sf, days=1.0)
    infinite = [r[0] for r in day.filter("isnan(f_amp - f_amp) or isnan(f_vol - f_vol) or isnan(f_temp - f_temp) "
                                         "or isnan(f_rate - f_rate)").select("f_device").distinct().collect()]
    wanted = day.filter(~F.col("f_device").isin(infinite)) if infinite else day
    assert sorted(scored.reading_id) == sorted(r[0] for r in wanted.select("reading_id").collect())
    assert scored.fault_probability.between(0, 1).all()

    latest = monitoring.latest_device_risk(spark, sf, minutes=1440, model_dir=trained["model_dir"]).toPandas()
    newest = scored.groupby("f_device").f_time.max()
    assert latest.set_index("device_id").ts.to_dict() == newest.to_dict()
    assert (latest.alert == (latest.fault_probability >= 0.8)).all()


def test_saved_model_scores_as_the_fitted_one(spark, sf, trained, no_training):
    both = monitoring.model_roundtrip(spark, sf, model_dir=trained["model_dir"])
    assert both.count() > 0 and both.filter("p_saved != p_loaded").isEmpty()


def test_fleet_and_history_reports_of_chosen_devices(spark, sf, trained, no_training):
    seen = [r[0] for r in valid_slice(spark, sf, days=1.0).groupBy("f_device").count().orderBy(F.desc("count"), "f_device").limit(3).collect()]
    fleet = monitoring.fleet_risk_report(spark, sf, roster=[*seen, "no such device"], model_dir=trained["model_dir"]).collect()
    assert sorted(r["device_id"] for r in fleet) == sorted([*seen, "no such device"])
    assert {r["device_id"]: r["status"] for r in fleet}["no such device"] == "no_data"

    out = os.path.join(tempfile.mkdtemp(prefix="history-"), "report")
    for saved in (None, trained["model_dir"]):
        folder = f"{out}-{bool(saved)}"
        compared = reports.history_report(spark, sf, out_dir=folder, devices=seen[:2], model_dir=saved).collect()
        assert {r["device_id"] for r in compared} <= set(seen[:2]) and [r["rank"] for r in compared] == list(range(1, len(compared) + 1))
        assert spark.read.option("header", True).csv(f"{folder}/comparison").count() == len(compared)


def test_a_pass_continues_from_the_one_before(spark, sf, trained, no_training):
    """With every device a candidate, no alert of the first tick is repeated within the cooldown."""
    out = os.path.join(tempfile.mkdtemp(prefix="passes-"), "monitor")
    run = lambda tick: monitoring.monitor_pass(spark, sf, tick, lookback_hours=12, threshold=0.0, cooldown_seconds=7200,
                                               escalation=1e9, out_dir=out, model_dir=trained["model_dir"]).collect()
    first, second = run(AS_OF - timedelta(hours=1)), run(AS_OF)
    assert first and not {r["device_id"] for r in first} & {r["device_id"] for r in second}
    assert {r["device_id"] for r in run(AS_OF)} == {r["device_id"] for r in second}
    log = spark.read.parquet(f"{out}/monitor_log")
    assert log.select("tick_time").distinct().count() == 2
    assert log.groupBy("tick_time", "device_id").count().filter("count > 1").isEmpty()
    lines = spark.read.option("recursiveFileLookup", True).text(f"{out}/alert_log").count()
    assert lines == len(first) + len(second)


def _fold(summaries, saved, cooldown=3600, escalation=1.2):
    """Alerts of (device, tick, peak) rows in tick order, from a saved state on."""
    state, alerts = dict(saved), []
    for device, tick, p in sorted(summaries):
        last = state.get(device)
        if last and tick <= last[0]:
            continue
        if last is None or (tick - last[0]).total_seconds() > cooldown or p > escalation * last[1]:
            state[device] = (tick, p)
            alerts.append((device, tick, p))
    return alerts, state


def test_catching_up_continues_from_saved_state(spark, sf, trained, no_training):
    """Runs that stop in between give the alerts of a single run, and a run from the new state gives none."""
    options = {"model_dir": trained["model_dir"], "threshold": 0.55}
    folder = tempfile.mkdtemp(prefix="catch-up-")
    run = lambda name, as_of=AS_OF, **more: [tuple(r)[:3] for r in monitoring.catch_up_monitoring(
        spark, sf, as_of, out_dir=f"{folder}/{name}", **options, **more).collect()]
    output = lambda name, part: monitoring.catch_up_output(spark, f"{folder}/{name}", part)
    whole = run("whole")

    log = [tuple(r) for r in output("whole", "monitor_log").filter("status = 'ok' and max_fault_probability >= 0.55").select(
        "device_id", "tick_time", "max_fault_probability").collect()]
    saved = {r[0]: (r[1], r[2]) for r in read_alert_state(spark, sf).collect()}
    expected, state = _fold(log, saved)
    assert sorted(whole) == sorted(expected) and len(whole) > 10
    assert {r[0]: (r[1], r[2]) for r in output("whole", "alert_state").collect()} == state
    assert output("whole", "alert_log").count() == output("whole", "alert_log").distinct().count() == len(whole)

    middle = sorted(tick for _, tick, _ in whole)[len(whole) // 2]
    first = run("parts", middle)
    # A run that stopped before its commit leaves files, but does not count.
    output("parts", "alerts").write.parquet(f"{folder}/parts/runs/stopped/alerts")
    assert first and sorted([*first, *run("parts")]) == sorted(whole)
    assert output("parts", "alert_log").count() == len(whole)
    assert run("parts") == [] and run("again", state=output("whole", "alert_state")) == []


def test_catching_up_frees_its_shuffle_files(spark, sf, trained, no_training, monkeypatch):
    written, write = {}, DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        written[os.path.basename(path)] = spark.conf.get(SHUFFLE_CLEANUP, "false")
        return write(writer, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    monitoring.catch_up_monitoring(spark, sf, model_dir=trained["model_dir"])
    assert (written["monitor_log"], written["alerts"]) == ("true", "true")


def test_backtest_scores_each_week_with_the_week_before(spark, sf):
    small = {"maxIter": 3, "maxDepth": 3}
    found = training.backtest_fault_model(spark, sf, weeks=3, params=small).orderBy("week_start").collect()
    assert [str(r["week_start"]) for r in found] == ["2026-12-18", "2026-12-25"]
    assert found[0]["test_rows"] == found[1]["train_rows"] and found[0]["test_faults"] == found[1]["train_faults"]
    assert all(r["auc"] > 0.6 and 0 < r["precision"] <= 1 and 0 < r["recall"] <= 1 for r in found)

    # The last week alone, as the training jobs see it (they include readings of the last second).
    alone = training.labelled_features_frame(spark, sf, AS_OF - timedelta(microseconds=1)).select("reading_id", "features", "is_fault")
    weekly = training.weekly_labelled_features(spark, sf, weeks=2).filter("week = 2").drop("week")
    assert found[1]["test_rows"] == alone.count()
    by_id = lambda frame: {r["reading_id"]: (r["is_fault"], pytest.approx(r["features"], rel=1e-9, abs=1e-9)) for r in frame.collect()}
    assert by_id(alone) == {r["reading_id"]: (r["is_fault"], r["features"]) for r in weekly.collect()}


def test_weeks_without_faults_train_nothing(spark, tmp_path):
    """A made-up device that only reads in the last week leaves every result NULL."""
    spark.sql("""select id reading_id, 'A' f_device, '0' f_err_code, 1 f_run_signal, timestamp_ntz'2026-12-30' + make_interval(0,0,0,0,0,id) f_time,
                 1d f_amp, 1d f_vol, 1d f_temp, 1d f_rate, '0' f_alarm, '' f_name, timestamp_ntz'2026-12-31' received_at
                 from range(20)""").write.parquet(str(tmp_path / "readings.parquet"))
    found = training.backtest_fault_model(spark, str(tmp_path), weeks=3).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0, None, None, None), (0, 0, 20, 0, None, None, None)]


class _InOrder:
    """Runs what a thread pool is given one after the other."""
    def __init__(self, **kwargs): pass
    def __enter__(self): return self
    def __exit__(self, *error): pass
    map = staticmethod(map)


def test_forecasts_know_no_later_readings(spark, sf, tmp_path):
    """Labels equal a direct search, and readings removed from the end change no earlier features."""
    columns = ["reading_id", "f_device", "f_time", "f_err_code", "f_alarm", "f_amp", "f_vol", "f_temp", "f_rate"]
    rows = valid_slice(spark, sf, columns, days=16).toPandas()
    reports = rows[(rows.f_err_code.notna() & (rows.f_err_code != "0")) | (rows.f_alarm == "1")].groupby("f_device").f_time.apply(sorted).to_dict()
    found = training.forecast_faults(spark, sf, model_dir=str(tmp_path / "model"), params={"maxIter": 2, "maxDepth": 3}).toPandas()
    finite = rows[["f_amp", "f_vol", "f_temp", "f_rate"]].abs().max(axis=1) < float("inf")
    tested = rows[finite & (rows.f_time >= AS_OF - timedelta(days=8)) & (rows.f_time < AS_OF - timedelta(days=1))]
    assert sorted(found.reading_id) == sorted(tested.reading_id) and found.fault_probability.between(0, 1).all()
    for row in found.itertuples():
        times = reports.get(row.f_device, [])
        place = bisect.bisect_right(times, row.f_time)
        assert row.fault_ahead == (place < len(times) and times[place] <= row.f_time + timedelta(days=1))

    cut = AS_OF - timedelta(days=3)
    spark.read.parquet(f"{sf}/readings.parquet").filter(F.col("f_time") <= F.lit(cut)).write.parquet(str(tmp_path / "readings.parquet"))
    whole, earlier = (
        {r["reading_id"]: r["features"] for r in training._forecast_rows(spark, folder, AS_OF).filter(F.col("f_time") <= F.lit(cut)).collect()}
        for folder in (sf, str(tmp_path)))
    assert whole == earlier
