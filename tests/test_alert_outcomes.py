"""Alert outcomes and the roster audit against direct loops over small made-up tables."""

import random
from datetime import datetime, timedelta

from faultscope.operators.outcomes import alert_outcomes, outcome_totals, with_covering_spans
from faultscope.operators.roster_audit import audit_roster

START = datetime(2026, 12, 1)
ALERTS = "device_id string, tick_time timestamp_ntz, fault_probability double"


def _direct(alerts, reports, hours):
    rows = []
    for device, tick, p in alerts:
        times = [t for d, t in reports if d == device and timedelta(0) <= t - tick < timedelta(hours=hours)]
        first = min(times, default=None)
        rows.append((device, tick, p, len(times), first, first and (first - tick) / timedelta(hours=1), bool(times)))
    return sorted(rows)


def test_outcomes_equal_a_loop_over_all_pairs(spark):
    """Overlapping alerts, ticks off the hour, and reports exactly at the tick and a full span later."""
    rng = random.Random(5)
    alerts = [(d, START + timedelta(minutes=30 * i), 0.9) for d in ("HOT", "B") for i in sorted(rng.sample(range(200), 40))]
    alerts += [("quiet", START, 0.8), ("early", datetime(1969, 12, 31, 23, 30), 0.8)]
    reports = [("HOT", START + timedelta(seconds=rng.randrange(400_000))) for _ in range(3000)]
    reports += [("B", t + timedelta(hours=h)) for d, t, _ in alerts if d == "B" for h in (0, 24)] + [("early", datetime(1970, 1, 1))]
    reports += [("b", START), ("B ", START)]
    made = spark.createDataFrame(alerts, ALERTS), spark.createDataFrame(reports, "f_device string, f_time timestamp_ntz")
    for hours in (1, 24):
        assert sorted(map(tuple, alert_outcomes(*made, hours).collect())) == _direct(alerts, reports, hours)
    assert outcome_totals(alert_outcomes(*made)).first()["alerts"] == len(alerts)
    assert tuple(outcome_totals(alert_outcomes(made[0].limit(0), made[1])).first()) == (0, 0, None)


def test_covering_spans_equal_a_loop_over_all_pairs(spark):
    """Spans that overlap, begin on and off the hour, and end exactly at an event."""
    rng = random.Random(8)
    spans = [("HOT", START + timedelta(seconds=rng.choice((1, 900, 3600)) * rng.randrange(400)), label) for label in ("a", "b", None) for _ in range(15)]
    spans.append(("early", datetime(1969, 12, 31, 23, 30), "a"))
    events = [("HOT", START + timedelta(minutes=15 * i)) for i in range(1800)] + [("early", datetime(1970, 1, 1)), ("none", START)]
    events += [(d, s + timedelta(hours=h, microseconds=-1)) for d, s, _ in spans for h in (0, 2)]
    made = spark.createDataFrame(events, "device_id string, event_time timestamp_ntz"), spark.createDataFrame(
        spans, "device_id string, start timestamp_ntz, label string")
    for hours in (1, 2, 24):
        wanted = [(d, t, sorted({str(x) for e, s, x in spans if e == d and timedelta(0) <= t - s < timedelta(hours=hours)})) for d, t in events]
        found = [(d, t, sorted(map(str, labels))) for d, t, labels in with_covering_spans(*made, hours).collect()]
        assert sorted(found) == sorted(wanted)


def test_audit_finds_readings_under_other_spellings(spark):
    nan, inf = float("nan"), float("inf")
    reads = [("PMP-1", START, 1.0), ("PMP-1", START + timedelta(days=99), 1.0), ("PMP-1", None, 1.0), ("PMP-1", START, nan),
             ("PMP-1", START, inf), ("pmp-1", START, 1.0), (" PMP-1\t", START, 1.0), (" PMP-1\t", START, None), ("É", START, 1.0),
             ("é", START, 1.0), (None, START, 1.0), ("unlisted", START, 1.0)]
    rows = [(i, d, t, a, 1.0, 1.0, 1.0) for i, (d, t, a) in enumerate(reads)]
    readings = spark.createDataFrame([*rows, *rows[:6]], "reading_id long, f_device string, f_time timestamp_ntz, f_amp double, "
                                                         "f_vol double, f_temp double, f_rate double")
    status = spark.createDataFrame([(d, "no_data") for d in ("PMP-1", "É", "nowhere")], "device_id string, status string")
    found = {r[0]: tuple(r[2:]) for r in audit_roster(status, readings, datetime(2027, 1, 1)).collect()}
    assert found == {"PMP-1": (START, 2, 1, [" PMP-1\t", "pmp-1"], 2), "É": (START, 0, 0, [], 0), "nowhere": (None, 0, 0, [], 0)}
