"""Rule-based fault labels for training, and the fleet-wide thresholds behind them.

A reading is labelled a fault when any rule fires:

* error code: present and not exactly ``'0'``;
* alarm: exactly ``'1'``;
* level: temperature above its 98th or below its 2nd percentile, current
  above its 98th, or speed below its 2nd percentile (all strict);
* change: absolute change of temperature or current strictly above its
  95th percentile (a device's first reading has no change and never fires).

Percentiles are fleet-wide over the training slice. Labels describe the
current reading and come largely from the model's own inputs, so a high AUC
shows that the model recovers the rules, not that it forecasts failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.operators.device_windows import DEFAULT_ROWS_PER_SEGMENT, lag_name, with_device_sequence
from faultscope.operators.metrics import running_totals

# (threshold name, source column, quantile) of the level and change rules.
THRESHOLD_SPECS = [
    ("temp_q02", "f_temp", 0.02),
    ("temp_q98", "f_temp", 0.98),
    ("amp_q98", "f_amp", 0.98),
    ("rate_q02", "f_rate", 0.02),
    ("temp_change_q95", "abs_temp_change", 0.95),
    ("amp_change_q95", "abs_amp_change", 0.95),
]
THRESHOLD_NAMES = [name for name, _, _ in THRESHOLD_SPECS]


def with_changes(slice_df: DataFrame, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Add ``f_temp_change`` and ``f_amp_change``: difference from the device's previous reading.

    Order is (f_time, reading_id) within each device; the first reading of a
    device has NULL changes.
    """
    seq = with_device_sequence(
        slice_df, "f_device", "f_time", "reading_id", lag_cols=["f_temp", "f_amp"], depth=1,
        rows_per_segment=rows_per_segment,
    )
    return (
        seq.withColumn("f_temp_change", F.col("f_temp") - F.col(lag_name("f_temp", 1)))
        .withColumn("f_amp_change", F.col("f_amp") - F.col(lag_name("f_amp", 1)))
        .drop(lag_name("f_temp", 1), lag_name("f_amp", 1))
    )


def _threshold_inputs(df: DataFrame, by: list[str] = ()) -> DataFrame:
    """Long form (metric, q, value) of the six threshold inputs; NULL and NaN values are skipped."""
    base = df.select(
        *by,
        "f_temp", "f_amp", "f_rate",
        F.abs("f_temp_change").alias("abs_temp_change"),
        F.abs("f_amp_change").alias("abs_amp_change"),
    )
    parts = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.lit(q).alias("q"), F.col(c).cast("double").alias("value"))
          for n, c, q in THRESHOLD_SPECS]
    )
    return (
        base.select(*by, F.explode(parts).alias("m"))
        .select(*by, "m.metric", "m.q", "m.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def exact_quantiles(long_df: DataFrame, group: list[str], value: str = "value", q: str = "q") -> DataFrame:
    """Exact linear-interpolation quantiles per group: value at position 1 + q(n - 1).

    Works on a frequency table (one row per distinct value per group, built by
    a partial aggregation, so a hot group collapses map-side). Cumulative
    counts come from a distributed prefix sum over (group, value) order, so
    no task holds a whole group; they locate the two order statistics around
    the position. ``q`` must be constant within a group.
    """
    freq = long_df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"), F.first(q).alias("__q"))
    cum = running_totals(freq, [*group, value], ["__c"])
    starts = cum.groupBy(*group).agg(F.min("__c__before").alias("__start"), F.sum("__c").alias("__n"))
    cum = cum.join(starts, group)
    prev = F.col("__c__before") - F.col("__start")
    cum = cum.withColumn("__prev", prev).withColumn("__cum", prev + F.col("__c"))
    pos = F.lit(1.0) + F.col("__q") * (F.col("__n") - F.lit(1)).cast("double")
    cum = cum.withColumn("__pos", pos)
    lo_rank = F.floor("__pos")
    hi_rank = F.ceil("__pos")
    covers_lo = (F.col("__prev") < lo_rank) & (lo_rank <= F.col("__cum"))
    covers_hi = (F.col("__prev") < hi_rank) & (hi_rank <= F.col("__cum"))
    picked = cum.groupBy(*group).agg(
        F.max(F.when(covers_lo, F.col(value))).alias("__vlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("__vhi"),
        F.first("__pos").alias("__pos"),
    )
    frac = F.col("__pos") - F.floor("__pos")
    # Next to an infinite value the difference has no use: equal neighbours and minus infinity stay as they are.
    low = F.col("__vlo")
    result = F.when((frac == 0) | (low == F.col("__vhi")) | (low == float("-inf")), low).otherwise(
        low + frac * (F.col("__vhi") - low)
    )
    return picked.select(*group, result.alias("quantile"))


def _one_row(long_result: DataFrame, names: list[str], value: str, by: list[str] = ()) -> DataFrame:
    return long_result.groupBy(*by).agg(
        *[F.max(F.when(F.col("metric") == n, F.col(value))).alias(n) for n in names]
    )


def label_thresholds(with_change_df: DataFrame, by: list[str] = ()) -> DataFrame:
    """One row with the six exact thresholds over a slice carrying ``f_temp_change`` and ``f_amp_change``.

    With ``by``, one row for each group of these columns, all from the same pass.
    """
    q = exact_quantiles(_threshold_inputs(with_change_df, by), [*by, "metric"])
    return _one_row(q, THRESHOLD_NAMES, "quantile", by)


def label_thresholds_approx(with_change_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The six thresholds from ``percentile_approx`` (rank error at most n / accuracy).

    Constant memory per metric whatever the data size; infinite values sort
    above every finite one.
    """
    long_df = _threshold_inputs(with_change_df)
    return long_df.agg(
        *[
            F.percentile_approx(F.when(F.col("metric") == n, F.col("value")), q, accuracy).alias(n)
            for n, _, q in THRESHOLD_SPECS
        ]
    )


def _gt(c: Column, threshold) -> Column:
    return F.coalesce((c > F.lit(threshold)) & ~F.isnan(c), F.lit(False))


def _lt(c: Column, threshold) -> Column:
    # NaN sorts above every number, so a NaN threshold would lie above each reading.
    return F.coalesce((c < F.lit(threshold)) & ~F.isnan(c) & ~F.isnan(F.lit(threshold)), F.lit(False))


def rule_columns(thresholds: dict, temp_change: str = "f_temp_change", amp_change: str = "f_amp_change") -> dict[str, Column]:
    """The four rule flags (0/1) and ``is_fault`` as expressions, given threshold values.

    ``temp_change``/``amp_change`` name the unfilled change columns (NULL on a
    device's first reading, which never fires the change rule).
    """
    t = thresholds
    by_error = F.coalesce(F.col("f_err_code").isNotNull() & (F.col("f_err_code") != "0"), F.lit(False))
    by_alarm = F.coalesce(F.col("f_alarm") == "1", F.lit(False))
    by_level = (
        _gt(F.col("f_temp"), t["temp_q98"]) | _lt(F.col("f_temp"), t["temp_q02"])
        | _gt(F.col("f_amp"), t["amp_q98"]) | _lt(F.col("f_rate"), t["rate_q02"])
    )
    by_change = _gt(F.abs(temp_change), t["temp_change_q95"]) | _gt(F.abs(amp_change), t["amp_change_q95"])
    return {
        "by_error": by_error.cast("int"),
        "by_alarm": by_alarm.cast("int"),
        "by_level": by_level.cast("int"),
        "by_change": by_change.cast("int"),
        "is_fault": (by_error | by_alarm | by_level | by_change).cast("int"),
    }


def collect_thresholds(thresholds_df: DataFrame) -> dict:
    """The one threshold row as a dict (a bounded, one-row result)."""
    row = thresholds_df.first()
    return {n: (row[n] if row is not None else None) for n in THRESHOLD_NAMES}


def fault_labels(with_change_df: DataFrame, thresholds: dict) -> DataFrame:
    """Per reading: the four rule flags and ``is_fault``, all 0/1."""
    rules = rule_columns(thresholds)
    return with_change_df.select("reading_id", "f_device", *[rules[k].alias(k) for k in rules])


def fault_source_counts(labels: DataFrame) -> DataFrame:
    """Readings flagged by each rule (they overlap), total faults and the fault rate."""
    n = F.count(F.lit(1)).cast("long")
    return labels.agg(
        n.alias("row_count"),
        F.count_if(F.col("by_error") == 1).cast("long").alias("error_faults"),
        F.count_if(F.col("by_alarm") == 1).cast("long").alias("alarm_faults"),
        F.count_if((F.col("by_level") == 1) | (F.col("by_change") == 1)).cast("long").alias("param_faults"),
        F.count_if(F.col("is_fault") == 1).cast("long").alias("total_faults"),
    ).withColumn("fault_rate", F.try_divide(F.col("total_faults").cast("double"), F.col("row_count").cast("double")))


# Training needs at least this many faults and both classes; oversampling
# needs this many rows in each class (k nearest neighbours with k = 5 - 1).
MIN_FAULTS = 5


def class_balance(labels: DataFrame) -> DataFrame:
    """Rows per class (both classes always present) with the training and oversampling guards."""
    counts = labels.agg(
        F.count_if(F.col("is_fault") == 0).cast("long").alias("n0"),
        F.count_if(F.col("is_fault") == 1).cast("long").alias("n1"),
    )
    total = F.col("n0") + F.col("n1")
    trainable = (F.col("n1") >= MIN_FAULTS) & (F.col("n0") >= 1)
    oversample_ok = (F.col("n1") >= MIN_FAULTS) & (F.col("n0") >= MIN_FAULTS)
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("is_fault"), F.col("n0").alias("row_count")),
                F.struct(F.lit(1).alias("is_fault"), F.col("n1").alias("row_count")),
            )
        ).alias("c"),
        total.alias("total"),
        trainable.alias("trainable"),
        oversample_ok.alias("oversample_ok"),
    )
    return rows.select(
        F.col("c.is_fault").alias("is_fault"),
        F.col("c.row_count").alias("row_count"),
        F.when(F.col("total") > 0, F.col("c.row_count") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
        "trainable",
        "oversample_ok",
    )
