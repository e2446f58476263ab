"""Segmented device windows equal one plain window per device, whatever the segment size."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultscope.operators import device_windows
from faultscope.operators.device_windows import with_device_sequence
from faultscope.operators.metrics import in_ranges


def _rows(seed):
    rng = random.Random(seed)
    rows, rid = [], 0
    # A hot device, quiet ones, a single-row device, repeated times (ties) and NULL fill values.
    for dev, n in [("HOT", 300), ("B", 3), ("C", 41), ("D", 1), ("E ", 17)]:
        for _ in range(n):
            rid += 1
            # The hot device reads mostly in a one-minute burst; others spread over a day.
            burst = dev == "HOT" and rng.random() < 0.8
            offset = rng.randint(40000, 40060) if burst else rng.choice([rng.randint(0, 90000), 500])
            t = datetime(2026, 12, 1) + timedelta(seconds=offset)
            x = float(rng.randint(-50, 50)) if rng.random() > 0.05 else float("inf")
            rs = None if rng.random() < 0.4 else rng.randint(0, 1)
            rows.append((rid, dev, t, x, rs))
    return rows


@pytest.mark.parametrize("rows_per_segment", [1, 4, 7, 50, 10_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_segmented_equals_plain_window(spark, rows_per_segment, seed):
    df = spark.createDataFrame(_rows(seed), "reading_id long, f_device string, f_time timestamp_ntz, x double, rs int")
    out = with_device_sequence(df, "f_device", "f_time", "reading_id", ["x"], 4, ["rs"], "seq",
                               rows_per_segment=rows_per_segment, sum_cols=["rs"])
    w = Window.partitionBy("f_device").orderBy("f_time", "reading_id")
    ref = df.select(
        "*",
        *[F.lag("x", k).over(w).alias(f"x__lag{k}") for k in range(1, 5)],
        F.last("rs", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs__ffill"),
        F.sum("rs").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs__sum"),
        F.row_number().over(w).cast("long").alias("seq"),
    )
    cols = ref.columns
    got = sorted(map(tuple, out.select(*cols).collect()))
    want = sorted(map(tuple, ref.select(*cols).collect()))
    assert got == want


def test_result_ignores_partitioning(spark):
    df = spark.createDataFrame(_rows(3), "reading_id long, f_device string, f_time timestamp_ntz, x double, rs int")
    a = with_device_sequence(df.repartition(1), "f_device", "f_time", "reading_id", ["x"], 2, rows_per_segment=5)
    b = with_device_sequence(df.repartition(7), "f_device", "f_time", "reading_id", ["x"], 2, rows_per_segment=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_segments_follow_the_rows(spark, monkeypatch):
    """One device gets as many segments as its rows need, none larger than allowed."""
    dealt = []

    def kept(*args):
        dealt.append(in_ranges(*args))
        return dealt[-1]

    monkeypatch.setattr(device_windows, "in_ranges", kept)
    df = spark.range(30_000).selectExpr("id reading_id", "'HOT' f_device", "timestamp_ntz'2026-12-01' + make_interval(0,0,0,0,0,0,id) f_time", "id x")
    out = with_device_sequence(df, "f_device", "f_time", "reading_id", ["x"], 2, seq_col="seq", rows_per_segment=100)
    assert out.filter("seq != x + 1 or x__lag1 != x - 1 or x__lag2 != x - 2 or (x > 1 and x__lag2 is null)").isEmpty()
    sizes = [r["count"] for r in dealt[0].groupBy("__seg").count().collect()]
    assert len(sizes) > 256 and max(sizes) <= 200
