"""Jobs without DuckDB SQL, checked against what they promise on the test tables."""

import json
import math

import numpy as np
import pytest

from faultscope.plans import reports, training

from compare import duck

VALID = """
SELECT DISTINCT * FROM readings
WHERE f_device IS NOT NULL AND f_time IS NOT NULL
  AND f_amp IS NOT NULL AND NOT isnan(f_amp) AND f_vol IS NOT NULL AND NOT isnan(f_vol)
  AND f_temp IS NOT NULL AND NOT isnan(f_temp) AND f_rate IS NOT NULL AND NOT isnan(f_rate)
"""


def _rank_ok(values, q, got, tol_share):
    """``got`` is one of the values and its rank lies within tol_share * n of position 1 + q(n - 1).

    For tiny n no value may lie that close to a fractional position, so one
    rank is always allowed.
    """
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    pos = 1 + q * (n - 1)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    assert lo <= hi, f"{got} is not one of the values"
    assert min(abs(r - pos) for r in (lo, hi)) <= max(tol_share * n, 1.0) or lo <= pos <= hi


def test_label_thresholds_approx_rank_error(spark, sf):
    got = training.label_thresholds_approx(spark, sf).first()
    rows = duck(sf, f"""
        WITH v AS ({VALID})
        SELECT f_temp, f_amp, f_rate,
               abs(f_temp - lag(f_temp) OVER w) AS tc, abs(f_amp - lag(f_amp) OVER w) AS ac
        FROM v WINDOW w AS (PARTITION BY f_device ORDER BY f_time, reading_id)""").rows
    cols = list(zip(*rows))
    clean = [[x for x in c if x is not None and not math.isnan(x)] for c in cols]
    _rank_ok(clean[0], 0.02, got["temp_q02"], 0.001)
    _rank_ok(clean[0], 0.98, got["temp_q98"], 0.001)
    _rank_ok(clean[1], 0.98, got["amp_q98"], 0.001)
    _rank_ok(clean[2], 0.02, got["rate_q02"], 0.001)
    _rank_ok(clean[3], 0.95, got["temp_change_q95"], 0.001)
    _rank_ok(clean[4], 0.95, got["amp_change_q95"], 0.001)


def test_box_stats_approx_rank_error(spark, sf):
    got = {r["device_id"]: r for r in reports.probability_box_stats_approx(spark, sf).collect()}
    rows = duck(sf, f"""
        WITH v AS ({VALID})
        SELECT f_device, least(1024, greatest(0, floor(32 * (f_temp - 40)))) / 1024.0 AS p FROM v""").rows
    per = {}
    for d, p in rows:
        per.setdefault(d, []).append(p)
    assert set(got) == set(per)
    for d, ps in per.items():
        r = got[d]
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            _rank_ok(ps, q, r[name], 0.01)
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        assert r["whisker_low"] == min(p for p in ps if p >= lo)
        assert r["whisker_high"] == max(p for p in ps if p <= hi)
        assert r["outliers"] == sum(1 for p in ps if p < lo or p > hi)


def test_prediction_json_records(spark, sf):
    latest = {r["device_id"]: r for r in reports.latest_prediction(spark, sf).collect()}
    out = reports.prediction_json(spark, sf).collect()
    assert {r["device_id"] for r in out} == set(latest)
    for r in out:
        rec = json.loads(r["record"])
        base = latest[r["device_id"]]
        assert list(rec) == ["device_id", "timestamp", "fault_probability", "risk_level", "is_fault_predicted",
                             "prediction"]
        assert rec["device_id"] == base["device_id"]
        assert rec["timestamp"] == base["ts"].strftime("%Y-%m-%d %H:%M:%S")
        assert rec["fault_probability"] == pytest.approx(base["fault_probability"])
        assert rec["is_fault_predicted"] is (base["is_fault_predicted"] == 1)
        assert rec["prediction"] == ("fault" if base["is_fault_predicted"] == 1 else "normal")
        assert r["alert"] == (base["fault_probability"] >= 0.8)


def test_split_and_folds_jobs(spark, sf):
    split = training.stratified_split(spark, sf).collect()
    n = {0: 0, 1: 0}
    t = {0: 0, 1: 0}
    for r in split:
        n[r["is_fault"]] += 1
        t[r["is_fault"]] += r["split"] == "test"
    for c in (0, 1):
        assert t[c] in (n[c] // 5, -(-n[c] // 5))
    assert sum(t.values()) == -(-(n[0] + n[1]) // 5)
    folds = training.stratified_folds(spark, sf).collect()
    for c in (0, 1):
        sizes = [sum(1 for r in folds if r["is_fault"] == c and r["fold"] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_stream_alerts_job_matches_arrival_order_fold(spark, sf):
    from faultscope.plans import monitoring

    got = sorted((r["device_id"], r["tick_time"], r["log_id"]) for r in monitoring.stream_alerts(spark, sf).collect())
    rows = duck(sf, "SELECT DISTINCT log_id, tick_time, device_id, max_fault_probability, status, written_at "
                    "FROM monitor_log ORDER BY written_at, log_id").rows
    taken, emitted, want = {}, {}, []
    for log_id, tick, dev, p, status, _ in rows:
        if status != "ok" or p < 0.8:
            continue
        if dev in taken and tick <= taken[dev]:
            continue
        taken[dev] = tick
        last = emitted.get(dev)
        if last is None or (tick - last[0]).total_seconds() > 3600 or p > 1.2 * last[1]:
            emitted[dev] = (tick, p)
            want.append((dev, tick, log_id))
    assert got == sorted(want)
