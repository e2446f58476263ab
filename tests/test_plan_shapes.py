"""Plan checks: filters reach the scan, and no job pairs rows without a join key."""

import pytest
from pyspark.sql import functions as F

from faultscope.operators.features import rolling_sensor_stats
from faultscope.plans import loading, reports, training
from faultscope.plans.common import valid_slice
from faultscope.schema import SENSORS

JOBS = {
    "filter_devices": loading.filter_devices,
    "readings_lookback": loading.readings_lookback,
    "newest_readings": loading.newest_readings,
    "active_devices": loading.active_devices,
    "device_risk_tier": reports.device_risk_tier,
    "alert_candidates": reports.alert_candidates,
    "device_ranking": reports.device_ranking,
    "top_device_daily_trend": reports.top_device_daily_trend,
    "top_fault_rate_devices": reports.top_fault_rate_devices,
    "probability_timeline": reports.probability_timeline,
    "combine_predictions": reports.combine_predictions,
    "probability_histogram": reports.probability_histogram,
    "sensor_histograms": reports.sensor_histograms,
    "probability_box_stats": reports.probability_box_stats,
    "engineer_features": training.engineer_features,
    "labelled_features": training.labelled_features,
    "sensor_rolling_stats_full": training.sensor_rolling_stats_full,
    "fault_labels": training.fault_labels,
    "roc_auc": training.roc_auc,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_keyless_joins(spark, sf, name):
    plan = _plan(JOBS[name](spark, sf))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_time_window_reaches_scan(spark, sf):
    plan = _plan(loading.readings_lookback(spark, sf))
    assert "GreaterThanOrEqual(f_time" in plan and "LessThanOrEqual(f_time" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(reports.device_risk_tier(spark, sf))
    assert "f_name" not in plan and "received_at" not in plan


def test_windows_of_large_devices_are_keyed_by_segment(spark, sf):
    rows = valid_slice(spark, sf, ["reading_id", "f_device", "f_time", *SENSORS])
    largest = rows.groupBy("f_device").count().agg(F.max("count")).first()[0]
    plan = _plan(rolling_sensor_stats(rows, rows_per_segment=largest - 1))
    lag_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert len(lag_windows) == 2 and sum("__seg" in line for line in lag_windows) == 1


def test_small_devices_get_one_plain_window(spark, sf):
    plan = _plan(training.sensor_rolling_stats_full(spark, sf))
    assert "__seg" not in plan and "Join" not in plan
