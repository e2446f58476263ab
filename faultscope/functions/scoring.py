"""Column expressions for scores, risk bands, thresholds and time literals.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope.schema import RISK_BAND_EDGES, RISK_BANDS


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def lookback_start(as_of: datetime | str, days: float) -> datetime:
    """``as_of`` minus ``days`` (fractional days allowed), to the microsecond."""
    return as_datetime(as_of) - timedelta(microseconds=round(days * 86_400_000_000))


def temperature_score(temp: str | Column = "f_temp") -> Column:
    """A fixed, model-free fault probability from temperature alone.

    ``p = min(1024, max(0, floor(32 * (temp - 40)))) / 1024``: zero at 40 deg C
    and below, rising in steps of 1/1024 to one at 72 deg C. Used as the
    scorer of report jobs that must be reproducible without a trained model;
    every value is a multiple of 1/1024, so sums are exact in any order.
    Clipping happens before ``floor`` so extreme inputs never overflow.
    """
    t = F.col(temp) if isinstance(temp, str) else temp
    raw = F.lit(32.0) * (t - F.lit(40.0))
    clipped = F.least(F.lit(1024.0), F.greatest(F.lit(0.0), raw))
    return (F.floor(clipped).cast("double") / F.lit(1024.0))


def risk_level(p: str | Column = "fault_probability") -> Column:
    """Per-reading risk band: low <= 0.3 < medium <= 0.6 < high <= 0.8 < extreme; p = 0 is low."""
    p = F.col(p) if isinstance(p, str) else p
    lo, mid, hi = RISK_BAND_EDGES
    return (
        F.when(p <= F.lit(lo), F.lit(RISK_BANDS[0]))
        .when(p <= F.lit(mid), F.lit(RISK_BANDS[1]))
        .when(p <= F.lit(hi), F.lit(RISK_BANDS[2]))
        .when(p.isNotNull(), F.lit(RISK_BANDS[3]))
    )


def band_order(level: str | Column = "risk_level") -> Column:
    """1..4 for low..extreme."""
    level = F.col(level) if isinstance(level, str) else level
    out = None
    for i, name in enumerate(RISK_BANDS, start=1):
        out = F.when(level == name, F.lit(i)) if out is None else out.when(level == name, F.lit(i))
    return out


def fault_flag(p: str | Column = "fault_probability", threshold: float = 0.5) -> Column:
    """1 when the probability reaches the threshold, else 0."""
    p = F.col(p) if isinstance(p, str) else p
    return (p >= F.lit(threshold)).cast("int")


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` holds (as a bigint)."""
    return F.count_if(cond).cast("long")


def with_score(df, scorer: Column | None = None, threshold: float = 0.5):
    """Attach ``fault_probability``, ``is_fault_predicted`` and ``risk_level`` using a column scorer."""
    scorer = temperature_score() if scorer is None else scorer
    return (
        df.withColumn("fault_probability", scorer)
        .withColumn("is_fault_predicted", fault_flag("fault_probability", threshold))
        .withColumn("risk_level", risk_level("fault_probability"))
    )
