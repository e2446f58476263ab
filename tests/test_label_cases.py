"""Hand-worked label cases: error codes, alarms, fleet-wide thresholds and strict comparisons."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultscope.operators import labels as lab


def _temps(spark):
    rows = [(i, "A", datetime(2024, 1, 1) + timedelta(hours=i), "0", "0", 10.0, float(i), 1000.0) for i in range(1, 101)]
    return spark.createDataFrame(
        rows, "reading_id long, f_device string, f_time timestamp_ntz, f_err_code string, f_alarm string, "
              "f_amp double, f_temp double, f_rate double")


def test_level_thresholds_and_strict_faults(spark):
    changes = lab.with_changes(_temps(spark))
    t = lab.collect_thresholds(lab.label_thresholds(changes))
    assert t["temp_q02"] == pytest.approx(2.98)
    assert t["temp_q98"] == pytest.approx(98.02)
    labels = lab.fault_labels(changes, t)
    faults = sorted(r["reading_id"] for r in labels.filter("is_fault = 1").collect())
    assert faults == [1, 2, 99, 100]
    assert labels.filter("by_change = 1").count() == 0


def test_error_code_and_alarm_rules(spark):
    codes = ["0", None, "E1", "", "00", " 0"]
    alarms = ["1", "0", "2", None, "1", "0"]
    rows = [(i, "A", datetime(2024, 1, 1) + timedelta(hours=i), c, a, 10.0, 30.0, 1000.0)
            for i, (c, a) in enumerate(zip(codes, alarms))]
    df = spark.createDataFrame(
        rows, "reading_id long, f_device string, f_time timestamp_ntz, f_err_code string, f_alarm string, "
              "f_amp double, f_temp double, f_rate double")
    changes = lab.with_changes(df)
    got = {r["reading_id"]: (r["by_error"], r["by_alarm"]) for r in
           lab.fault_labels(changes, lab.collect_thresholds(lab.label_thresholds(changes))).collect()}
    assert [got[i][0] for i in range(6)] == [0, 0, 1, 1, 1, 1]
    assert [got[i][1] for i in range(6)] == [1, 0, 0, 0, 1, 0]


def test_approx_thresholds_within_rank_error(spark):
    changes = lab.with_changes(_temps(spark))
    approx = lab.label_thresholds_approx(changes).first()
    assert abs(approx["temp_q98"] - 98.02) <= 1.0
    assert abs(approx["temp_q02"] - 2.98) <= 1.0


def test_class_balance_guards(spark):
    df = spark.createDataFrame([(i, 1 if i < 4 else 0) for i in range(20)], "reading_id long, is_fault int")
    rows = {r["is_fault"]: r for r in lab.class_balance(df).collect()}
    assert rows[1]["row_count"] == 4 and not rows[1]["trainable"] and not rows[0]["oversample_ok"]
    empty = lab.class_balance(df.filter(F.lit(False))).collect()
    assert sorted((r["is_fault"], r["row_count"], r["share"]) for r in empty) == [(0, 0, 0.0), (1, 0, 0.0)]


def test_infinite_readings_leave_the_thresholds_usable(spark):
    """One temperature of minus infinity among thirty made-up readings, and currents that are infinite."""
    rows = [(i, "A", datetime(2024, 1, 1) + timedelta(hours=i), "0", "0", float("inf"),
             float("-inf") if i == 7 else 30.0 + i, 1000.0) for i in range(30)]
    changes = lab.with_changes(spark.createDataFrame(
        rows, "reading_id long, f_device string, f_time timestamp_ntz, f_err_code string, f_alarm string, "
              "f_amp double, f_temp double, f_rate double"))
    t = lab.collect_thresholds(lab.label_thresholds(changes))
    assert t["temp_q02"] == float("-inf") and t["temp_q98"] == pytest.approx(58.42) and t["amp_q98"] == float("inf")
    labels = lab.fault_labels(changes, t)
    assert [r["reading_id"] for r in labels.filter("by_level = 1").collect()] == [29]
    nan = lab.fault_labels(changes, {**t, "temp_q02": float("nan"), "rate_q02": float("nan")})
    assert nan.filter("by_level = 1").count() == 1
