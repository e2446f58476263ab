"""Alert suppression: the hand case, a brute-force replay, and the stream across restarts."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from faultscope.schema import MONITOR_LOG_SCHEMA
from faultscope.streaming import alerts as stream

T0 = datetime(2024, 1, 1)


def _candidates(spark, rows):
    return spark.createDataFrame(
        [(d, T0 + timedelta(seconds=s), p, p, 0) for d, s, p in rows],
        "device_id string, tick_time timestamp_ntz, fault_probability double, avg_fault_probability double, "
        "extreme_risk_count bigint")


def _brute(rows, cooldown=3600, esc=1.2):
    out = []
    for dev in sorted({d for d, _, _ in rows}):
        last = None
        for _, s, p in sorted(r for r in rows if r[0] == dev):
            if last is None or s - last[0] > cooldown or p > esc * last[1]:
                out.append((dev, s))
                last = (s, p)
    return sorted(out)


def _log_rows(rng, n):
    """Made-up monitor-log rows for the test."""
    rows = []
    for i in range(n):
        dev = rng.choice(["A", "B"])
        tick = T0 + timedelta(hours=rng.randint(0, 30))
        p = rng.choice([0.5, 0.8, 0.85, 0.99, 1.0])
        status = rng.choice(["ok", "ok", "ok", "failed"])
        rows.append((i, tick, dev, 10, 1, p / 2, p, 0, 1, status, T0 + timedelta(hours=40, seconds=i)))
    return rows


def _stream_brute(rows):
    state, out = {}, []
    for r in sorted(rows, key=lambda x: (x[10], x[0])):
        tick, dev, p, status = r[1], r[2], r[6], r[9]
        if status != "ok" or p < 0.8:
            continue
        taken, emit = state.get(dev, (None, None))
        if taken is not None and tick <= taken:
            continue
        taken = tick
        if emit is None or (tick - emit[0]).total_seconds() > 3600 or p > 1.2 * emit[1]:
            out.append((dev, tick))
            emit = (tick, p)
        state[dev] = (taken, emit)
    return sorted(out)


def test_stream_restart_equals_brute_force(spark):
    rng = random.Random(11)
    rows = _log_rows(rng, 120)
    # Land the log as four files; run the stream after each one lands (a restart each time).
    src = tempfile.mkdtemp(prefix="log-src-")
    out = tempfile.mkdtemp(prefix="log-out-")
    for part in range(4):
        chunk = rows[part * 30:(part + 1) * 30]
        spark.createDataFrame(chunk, MONITOR_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
        stream.run_alert_stream(spark, os.path.join(src, "*"), out, max_files_per_trigger=1)
    got = sorted((r["device_id"], r["tick_time"]) for r in stream.read_alerts(spark, out).collect())
    assert got == _stream_brute(rows)
    lines = spark.read.text(os.path.join(out, "alert_log")).count()
    assert lines == len(got)


def test_stream_remembers_ticks_before_1970():
    """A made-up device whose clock stands at 1969: its second tick falls into the cooldown."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    fold, state = stream._fold(7200 * 1_000_000, 1.2), State()
    emitted = []
    for number in range(3):
        tick = pd.Timestamp("1969-12-31 12:00:00") + pd.Timedelta(hours=number)
        row = pd.DataFrame({"device_id": ["A"], "tick_time": [tick], "max_fault_probability": [0.9], "avg_fault_probability": [0.5],
                            "extreme_risk_count": [1], "written_at": [tick], "log_id": [number]})
        emitted += [t for out in fold(("A",), iter([row]), state) for t in out["tick_time"]]
    assert emitted == [pd.Timestamp("1969-12-31 12:00:00")]
