"""Hand-worked cases of bands, tiers, rosters, metrics and distributions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faultscope.functions.scoring import risk_level, temperature_score
from faultscope.operators import distributions, fleet, metrics


def test_bands_and_tiers(spark):
    ps = [0.0, 0.3, 0.5, 0.6, 0.8, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    bands = [r[0] for r in df.select(risk_level("p")).collect()]
    assert bands == ["low", "low", "medium", "medium", "high", "extreme"]
    status = spark.createDataFrame([(f"D{i}", "ok", p) for i, p in enumerate(ps)],
                                   "device_id string, status string, max_fault_probability double")
    tiers = [r["tier"] for r in fleet.device_risk_tier(status).orderBy("device_id").collect()]
    assert tiers == ["low", "low", "medium", "medium", "high", "high"]


def test_temperature_score(spark):
    df = spark.createDataFrame([(t,) for t in [10.0, 40.0, 40.03, 41.0, 72.0, 1e308]], "f_temp double")
    assert [r[0] for r in df.select(temperature_score()).collect()] == [0.0, 0.0, 0.0, 32 / 1024, 1.0, 1.0]


def _roster_lines(spark):
    # Made-up roster files for the test.
    lines = [("a.txt", 1, " A "), ("a.txt", 2, ""), ("a.txt", 3, "\tB\r"), ("a.txt", 4, "A"), ("a.txt", 5, "a"),
             ("b.csv", 1, "id,site"), ("b.csv", 2, "007,x"), ("b.csv", 3, '"Q,1","y"'), ("b.csv", 4, ",z"),
             ("b.csv", 5, '"say ""hi""",w'), ("c.lst", 1, "Z")]
    return spark.createDataFrame(lines, "list_name string, line_no int, line string")


def test_roster_status_no_data_and_failed(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "A", t, 1.0, 1.0, 50.0, 1.0), (2, "C", t, float("inf"), 1.0, 50.0, 1.0)]
    scored = spark.createDataFrame(rows, "reading_id long, f_device string, f_time timestamp_ntz, f_amp double, "
                                         "f_vol double, f_temp double, f_rate double")
    scored = scored.withColumn("fault_probability", temperature_score()).withColumn(
        "is_fault_predicted", (F.col("fault_probability") >= 0.5).cast("int")).withColumn(
        "risk_level", risk_level("fault_probability"))
    roster = spark.createDataFrame([("A",), ("Z",), ("C",)], "device_id string")
    got = {r["device_id"]: r for r in fleet.roster_status(roster, fleet.device_summary(scored)).collect()}
    assert got["Z"]["status"] == "no_data" and got["Z"]["total_records"] == 0
    assert got["C"]["status"] == "failed" and got["C"]["total_records"] == 1 and got["C"]["max_fault_probability"] == 0
    assert got["A"]["status"] == "ok"


def test_auc_and_report(spark):
    rows = [(0, p) for p in (0.1, 0.4, 0.6, 0.7)] + [(1, p) for p in (0.4, 0.8, 0.9)]
    df = spark.createDataFrame(rows, "is_fault int, fault_probability double")
    r = metrics.roc_auc(df).first()
    assert r["auc"] == pytest.approx(9.5 / 12)
    rep = {x["label"]: x for x in metrics.classification_report(
        df.withColumn("predicted", (F.col("fault_probability") >= 0.5).cast("int"))).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(2 / 3)
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == pytest.approx(0.5)
    assert rep["accuracy"]["f1"] == pytest.approx(4 / 7) and rep["accuracy"]["precision"] is None
    assert rep["1"]["f1"] == pytest.approx(4 / 7) and rep["0"]["f1"] == pytest.approx(4 / 7)


def test_auc_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.randint(0, 20) / 20) for _ in range(300)]
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "is_fault int, fault_probability double").repartition(5)
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(brute)


def test_box_stats_and_histogram(spark):
    df = spark.createDataFrame([("A", p) for p in (0.1, 0.2, 0.3, 0.4, 1.0)], "f_device string, fault_probability double")
    r = distributions.probability_box_stats(df).first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((0.2, 0.3, 0.4))
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (0.1, 0.4, 1)
    vals = spark.createDataFrame([(float(i),) for i in range(101)], "fault_probability double")
    h = {x["bin"]: x["row_count"] for x in distributions.probability_histogram(vals).collect()}
    assert len(h) == 50 and all(h[b] == 2 for b in range(49)) and h[49] == 3
    const = spark.createDataFrame([(0.7,), (0.7,)], "fault_probability double")
    rows = distributions.probability_histogram(const).orderBy("bin").collect()
    assert rows[0]["bin_low"] == pytest.approx(0.2) and rows[-1]["bin_high"] == pytest.approx(1.2)
    assert sum(x["row_count"] for x in rows) == 2
