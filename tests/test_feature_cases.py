"""Hand-worked feature cases: rolling windows, fill within a device, calendar flags."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultscope.operators.features import calendar_features, engineer_features, rolling_sensor_stats


def _fx_a(spark, newest_first=False):
    base = datetime(2024, 1, 5, 8, 0, 0)
    rows = [(i + 1, "A", base + timedelta(minutes=30 * i), amp) for i, amp in enumerate([1, 2, 3, 4, 5, 9])]
    rows.append((7, "B", base, 10))
    if newest_first:
        rows = sorted(rows, key=lambda r: r[2], reverse=True)
    out = [(rid, dev, t, 1, float(a), 220.0, 30.0, 1000.0) for rid, dev, t, a in rows]
    return spark.createDataFrame(
        out, "reading_id long, f_device string, f_time timestamp_ntz, f_run_signal int, "
             "f_amp double, f_vol double, f_temp double, f_rate double")


EXPECTED_A = {
    # reading_id: (time_since_start, ma5, std5, change, dev)
    1: (0.0, 1.0, 0.0, 0.0, -3.0),
    2: (0.5, 1.5, 0.707107, 1.0, -2.0),
    3: (1.0, 2.0, 1.0, 1.0, -1.0),
    4: (1.5, 2.5, 1.290994, 1.0, 0.0),
    5: (2.0, 3.0, 1.581139, 1.0, 1.0),
    6: (2.5, 4.6, 2.701851, 4.0, 5.0),
    7: (0.0, 10.0, 0.0, 0.0, 0.0),
}


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("rows_per_segment", [2, 1_000_000])
def test_window_features_fill_within_device(spark, newest_first, rows_per_segment):
    feats = engineer_features(_fx_a(spark, newest_first), rows_per_segment=rows_per_segment)
    got = {r["reading_id"]: r for r in feats.collect()}
    for rid, (tss, ma5, std5, change, dev) in EXPECTED_A.items():
        r = got[rid]
        assert r["time_since_start"] == pytest.approx(tss)
        assert r["f_amp_ma5"] == pytest.approx(ma5)
        assert r["f_amp_std5"] == pytest.approx(std5, abs=1e-6)
        assert r["f_amp_change"] == pytest.approx(change)
        assert r["f_amp_dev"] == pytest.approx(dev)
    # Device B's single row must not inherit A's values.
    assert got[7]["f_amp_std5"] == 0.0 and got[7]["f_amp_change"] == 0.0


def test_run_signal_forward_fill_stays_in_device(spark):
    rows = [
        (1, "A", datetime(2024, 1, 1, 0, 0), 1),
        (2, "A", datetime(2024, 1, 1, 1, 0), None),
        (3, "B", datetime(2024, 1, 1, 0, 30), None),
        (4, "B", datetime(2024, 1, 1, 2, 0), 0),
        (5, "B", datetime(2024, 1, 1, 3, 0), None),
    ]
    df = spark.createDataFrame(
        [(r, d, t, s, 1.0, 2.0, 3.0, 4.0) for r, d, t, s in rows],
        "reading_id long, f_device string, f_time timestamp_ntz, f_run_signal int, f_amp double, f_vol double, "
        "f_temp double, f_rate double")
    for rps in (1, 100):
        got = {r["reading_id"]: r["f_run_signal"] for r in engineer_features(df, rows_per_segment=rps).collect()}
        assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_infinite_devices_left_out(spark):
    df = _fx_a(spark).withColumn("f_amp", F.when(F.col("reading_id") == 7, float("inf")).otherwise(F.col("f_amp")))
    assert {r["f_device"] for r in engineer_features(df).collect()} == {"A"}


def test_rolling_stats_unfilled_with_infinity(spark):
    df = _fx_a(spark).withColumn("f_amp", F.when(F.col("reading_id") == 3, float("inf")).otherwise(F.col("f_amp")))
    got = {r["reading_id"]: r for r in rolling_sensor_stats(df).collect()}
    assert got[1]["f_amp_std5"] is None
    assert got[3]["f_amp_ma5"] == float("inf")
    assert got[4]["f_amp_std5"] != got[4]["f_amp_std5"]  # NaN


def test_calendar(spark):
    cases = [
        ("2024-01-05 21:59:59", 21, 4, 0, 0),
        ("2024-01-05 22:00:00", 22, 4, 0, 1),
        ("2024-01-06 06:59:59", 6, 5, 1, 1),
        ("2024-01-07 07:00:00", 7, 6, 1, 0),
        ("2024-01-08 00:00:00", 0, 0, 0, 1),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string").select(
        F.col("t"), F.col("t").cast("timestamp_ntz").alias("f_time"))
    got = {r["t"]: (r["hour"], r["day_of_week"], r["is_weekend"], r["is_night"]) for r in calendar_features(df).collect()}
    for t, *want in cases:
        assert got[t] == tuple(want)


def test_extra_user_feature(spark):
    from faultscope.operators.features import feature_vector

    feats = engineer_features(_fx_a(spark), extra={"amp_per_rate": F.col("f_amp") / F.col("f_rate")})
    vec = feats.select("reading_id", feature_vector(feats, extra=["amp_per_rate"])).orderBy("reading_id").first()
    assert len(vec["features"]) == 30 and vec["features"][-1] == 1.0 / 1000.0


def test_adding_a_device_leaves_others_unchanged(spark):
    base = _fx_a(spark)
    extra = spark.createDataFrame(
        [(100 + i, "Z", datetime(2024, 1, 5, 7, 0) + timedelta(minutes=7 * i), None, float(50 + i), 230.0, 80.0, 10.0)
         for i in range(9)],
        base.schema)
    before = {r["reading_id"]: tuple(r) for r in engineer_features(base.repartition(3)).collect()}
    after = {r["reading_id"]: tuple(r) for r in engineer_features(base.unionByName(extra).repartition(5)).collect()
             if r["f_device"] != "Z"}
    assert before == after


def test_zero_denominator_ratio_takes_previous_value(spark):
    t = datetime(2024, 1, 1)
    rows = [
        (1, "A", t, 1, 2.0, 100.0, 40.0, 1000.0),
        (2, "A", t + timedelta(hours=1), 1, -1e-8, 100.0, 40.0, 1000.0),
        (3, "B", t, 1, -1e-8, 100.0, 40.0, 1000.0),
    ]
    df = spark.createDataFrame(rows, "reading_id long, f_device string, f_time timestamp_ntz, f_run_signal int, "
                                     "f_amp double, f_vol double, f_temp double, f_rate double")
    for rps in (1, 100):
        got = {r["reading_id"]: r["temp_amp_ratio"] for r in engineer_features(df, rows_per_segment=rps).collect()}
        assert got[2] == pytest.approx(got[1]) and got[1] == pytest.approx(40.0 / (2.0 + 1e-8))
        assert got[3] == 0.0
