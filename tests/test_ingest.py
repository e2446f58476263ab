"""Landing readings: validity, quarantine reasons and rerun safety."""

import os
import tempfile
from datetime import datetime

from faultscope.schema import READINGS_SCHEMA
from faultscope.sources import readings


def _raw(spark, extra=()):
    t = datetime(2026, 12, 1)
    nan = float("nan")
    # Made-up readings for the test, one per quarantine reason.
    rows = [
        (1, "A", "0", 1, t, 1.0, 2.0, 3.0, 4.0, "0", "n", t),
        (1, "A", "0", 1, t, 1.0, 2.0, 3.0, 4.0, "0", "n", t),  # a re-delivered copy
        (2, None, "0", 1, t, 1.0, 2.0, 3.0, 4.0, "0", "n", t),
        (3, "B", "0", 1, None, 1.0, 2.0, 3.0, 4.0, "0", "n", t),
        (4, "B", "0", 1, t, None, 2.0, 3.0, 4.0, "0", "n", t),
        (5, "B", "0", 1, t, 1.0, nan, 3.0, 4.0, "0", "n", t),
        (6, "B ", "0", None, t, float("inf"), 2.0, 3.0, 4.0, None, None, t),
        *extra,
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_ingest_is_rerun_safe(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    clean, bad = os.path.join(base, "clean"), os.path.join(base, "bad")
    first = readings.ingest_readings(_raw(spark), clean, bad)
    assert sorted(r["reading_id"] for r in first.collect()) == [1, 6]
    t = datetime(2026, 12, 2)
    more = [(7, "C", "0", 1, t, 1.0, 2.0, 3.0, 4.0, "0", "n", t)]
    second = readings.ingest_readings(_raw(spark, more), clean, bad)
    assert sorted(r["reading_id"] for r in second.collect()) == [1, 6, 7]
    reasons = {r["reading_id"]: r["reason"] for r in spark.read.parquet(bad).collect()}
    assert reasons == {2: "missing_device", 3: "missing_time", 4: "missing_sensor", 5: "nan_sensor"}
    assert second.filter("reading_id = 6").first()["f_device"] == "B "


def test_landing_bounds_the_rows_of_a_task(spark):
    """The eight rows, one of them a copy, are dealt to tasks of about two rows, whatever the session's settings."""
    raw = _raw(spark, [(7, "C", "0", 1, datetime(2026, 12, 2), 1.0, 2.0, 3.0, 4.0, "0", "n", datetime(2026, 12, 2))])
    once = readings._once(raw, rows_per_task=2)
    assert once.rdd.getNumPartitions() == 4
    assert sorted(r["reading_id"] for r in once.collect()) == [1, 2, 3, 4, 5, 6, 7]
