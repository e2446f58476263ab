"""Evaluation metrics of a score against labels: exact ROC AUC and a classification report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.session import cut_lineage


def in_ranges(df: DataFrame, order: list, name: str, ranges: int | None = None) -> DataFrame:
    """``df`` dealt into ranges of ``order``, with the range's number stored in column ``name``.

    There are about ``ranges`` of them, by default as many as shuffle partitions.

    The rows are written with their number to the checkpoint folder. Plans that read the result more than
    once, each with its own columns, then agree on every row's range; ranges computed anew for each use
    would have other edges.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return cut_lineage(dealt.withColumn(name, F.spark_partition_id()))


def running_totals(df: DataFrame, order_cols: str | list[str], cols: list[str]) -> DataFrame:
    """Add ``<c>__before``: the sum of ``c`` over rows strictly earlier in ``order_cols`` order.

    Distributed prefix sum: rows are dealt into stored ranges of the order key,
    each range sums its rows, a table with one row per range gives the offsets,
    and each range adds its offset to a local running sum. No task ever sees
    more than one range. The order key must be distinct per row.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    ranged = in_ranges(df, order, "__pid")
    totals = ranged.groupBy("__pid").agg(*[F.sum(c).alias(f"{c}__tot") for c in cols])
    w_p = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"{c}__tot").over(w_p), F.lit(0)).alias(f"{c}__off") for c in cols])
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}__loc") for c in cols])
    out = local.join(F.broadcast(offsets), "__pid")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"{c}__off") + F.col(f"{c}__loc")).alias(f"{c}__before") for c in cols],
    )


def roc_auc(scored: DataFrame, label: str = "is_fault", score: str = "fault_probability") -> DataFrame:
    """One row: positives, negatives and the exact AUC (ties count one half; NULL if a class is empty).

    AUC = P(score of a random positive > score of a random negative) + half
    the tie probability, computed from per-score class counts: for every
    distinct score, positives there times negatives strictly below, plus half
    of positives times negatives there. No binning, no pairs.
    """
    freq = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    cum = running_totals(freq, "s", ["neg"])
    wins = F.col("pos").cast("double") * F.col("neg__before").cast("double") + F.lit(0.5) * F.col("pos").cast(
        "double"
    ) * F.col("neg").cast("double")
    agg = cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(wins).alias("__wins"),
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__wins") / denom).alias("auc"),
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "is_fault", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    A ratio with a zero denominator is 0. The report is built from the four
    confusion counts of one aggregation.
    """
    y, p = F.col(label), F.col(predicted)
    c = scored.agg(
        F.count_if((y == 1) & (p == 1)).cast("double").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("double").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("double").alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    m = c.select(
        prec1.alias("p1"), rec1.alias("r1"), prec0.alias("p0"), rec0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tp + tn).alias("correct"),
    )
    m = m.withColumn("f1_1", _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    m = m.withColumn("f1_0", _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    n = F.col("s0") + F.col("s1")

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def wmean(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), _ratio(F.col("correct"), n), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, n),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f1_0", "f1_1"), n),
    )
    return m.select(F.inline(rows))
