"""Running totals, positions and segments over many ranges, with columns beyond the sort key."""

import re

import pytest
from pyspark.sql import functions as F

from faultscope.operators.device_windows import with_device_sequence
from faultscope.operators.labels import exact_quantiles
from faultscope.operators.metrics import roc_auc
from faultscope.operators.selection import with_position

N = 200_000


@pytest.fixture
def many_ranges(spark):
    """Small advisory partitions, so every plan coalesces its own number of ranges."""
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.shuffle.partitions": "64",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def shuffled(spark):
    place = (F.col("id") * 7919) % N
    return spark.range(0, N, 1, 16).select(place.alias("v"), F.repeat(F.lit("x"), (place % 40).cast("int")).alias("extra"))


def test_positions_are_distinct_and_in_order(many_ranges):
    found = with_position(shuffled(many_ranges), [F.col("v").desc()], None)
    wrong = found.filter((F.col("position") != N - F.col("v")) | (F.length("extra") != F.col("v") % 40))
    assert wrong.count() == 0 and found.count() == N


def test_auc_of_distinct_scores(many_ranges):
    # Every third score is a fault; a fault at place v beats the non-faults below it.
    scored = shuffled(many_ranges).select((F.col("v") / N).alias("fault_probability"), (F.col("v") % 3 == 2).cast("int").alias("is_fault"))
    faults = N // 3
    wins = sum(2 * (k + 1) for k in range(faults))
    row = roc_auc(scored).first()
    assert row["positives"] == faults and row["auc"] == pytest.approx(wins / faults / (N - faults), abs=1e-12)


def test_quantiles_of_many_groups(many_ranges):
    groups = 500
    rows = shuffled(many_ranges).select((F.col("v") % groups).alias("g"), F.floor(F.col("v") / groups).cast("double").alias("value"),
                                        F.lit(0.25).alias("q"))
    found = exact_quantiles(rows, ["g"])
    assert found.count() == groups
    assert found.filter(F.abs(F.col("quantile") - 0.25 * (N // groups - 1)) > 1e-9).count() == 0


def test_hot_device_is_dealt_out_by_segment(many_ranges):
    """One reading of 1970 leaves the segments even, and rows are exchanged by device and segment."""
    rows = many_ranges.range(20_000).select(F.substring(F.concat(F.lit("A"), "id"), 1, 1).alias("device"), F.when(F.col("id") == 0, -1.8e15).otherwise(F.col("id")).alias("t"),
                                            "id", F.col("id").cast("double").alias("x"))
    found = with_device_sequence(rows, "device", "t", "id", lag_cols=["x"], depth=2, seq_col="n", rows_per_segment=1_000)
    assert found.filter((F.col("n") != F.col("id") + 1) | (F.coalesce("x__lag2", F.col("x") - 2) != F.col("x") - 2)).count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(device#\d+, __seg#\d+L?, \d+\)", plan)
