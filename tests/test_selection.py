"""Selection helpers: positions without a row cap, time filters, rosters as filters."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from faultscope.operators import selection


def test_positions_without_cap_match_sorting(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 30), f"D{rng.randint(0, 5)}") for i in range(500)]
    df = spark.createDataFrame(rows, "reading_id long, v int, d string").repartition(6)
    out = selection.with_position(df, [F.col("v").desc(), F.col("reading_id").desc()], None)
    got = sorted((r["position"], r["reading_id"]) for r in out.collect())
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], -r[0])))]
    assert got == want


def test_newest_readings_all(spark):
    t = datetime(2026, 12, 31)
    rows = [(i, "A", t + timedelta(minutes=i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "reading_id long, f_device string, f_time timestamp_ntz")
    out = selection.newest_readings(df, 0)
    assert out.count() == 50
    first = out.filter("position = 1").first()
    assert first["reading_id"] == 48


def test_time_filters(spark):
    t = datetime(2026, 12, 1)
    rows = [(1, t), (2, t + timedelta(days=7) - timedelta(seconds=1)), (3, t + timedelta(days=7)), (4, datetime(2027, 3, 1))]
    df = spark.createDataFrame(rows, "reading_id long, f_time timestamp_ntz")
    rng = selection.filter_time_range(df, "2026-12-01 00:00:00.9", "2026-12-07 23:59:59.5")
    assert sorted(r[0] for r in rng.collect()) == [1, 2]
    back = selection.filter_lookback(df, 1 / 24, datetime(2026, 12, 8))
    assert sorted(r[0] for r in back.collect()) == [2, 3]
    roster = spark.createDataFrame([("A",), ("A",)], "device_id string")
    devs = spark.createDataFrame([(1, "A"), (2, "a"), (3, "A ")], "reading_id long, f_device string")
    assert [r["reading_id"] for r in selection.filter_devices(devs, roster).collect()] == [1]
    assert selection.filter_devices(devs, roster.filter("false")).count() == 3
